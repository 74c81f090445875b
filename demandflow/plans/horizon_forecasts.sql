-- Export rows starting inside the 24-month horizon, both ends included.
SELECT * FROM fcst_export WHERE start_ts BETWEEN TIMESTAMP '2016-01-01 00:00:00' AND TIMESTAMP '2018-01-01 00:00:00'
