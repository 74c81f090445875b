-- The landed export feed: every row plus bucket year and month.
SELECT *, CAST(year(start_ts) AS INTEGER) AS cal_year, CAST(month(start_ts) AS INTEGER) AS cal_month FROM fcst_export
