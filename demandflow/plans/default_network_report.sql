-- The Biscuit report: matrix over every described item, closed bounds.
WITH bounds AS (
  SELECT n, TIMESTAMP '2016-01-01 00:00:00' + INTERVAL (n - 1) MONTH AS lo, TIMESTAMP '2016-01-01 00:00:00' + INTERVAL (n) MONTH AS hi FROM range(1, 25) t(n)
),
cells AS (
  SELECT f.sku, b.n AS period, f.qty * i.case_weight AS lbs
  FROM fcst_export f JOIN item_master i ON f.sku = i.sku AND i.description IS NOT NULL AND i.description <> ''
  JOIN bounds b ON f.start_ts BETWEEN b.lo AND b.hi
),
wide AS (SELECT sku,
  CAST(SUM(CASE WHEN period = 1 THEN lbs END) AS DECIMAL(38,8)) AS month_1,
  CAST(SUM(CASE WHEN period = 2 THEN lbs END) AS DECIMAL(38,8)) AS month_2,
  CAST(SUM(CASE WHEN period = 3 THEN lbs END) AS DECIMAL(38,8)) AS month_3,
  CAST(SUM(CASE WHEN period = 4 THEN lbs END) AS DECIMAL(38,8)) AS month_4,
  CAST(SUM(CASE WHEN period = 5 THEN lbs END) AS DECIMAL(38,8)) AS month_5,
  CAST(SUM(CASE WHEN period = 6 THEN lbs END) AS DECIMAL(38,8)) AS month_6,
  CAST(SUM(CASE WHEN period = 7 THEN lbs END) AS DECIMAL(38,8)) AS month_7,
  CAST(SUM(CASE WHEN period = 8 THEN lbs END) AS DECIMAL(38,8)) AS month_8,
  CAST(SUM(CASE WHEN period = 9 THEN lbs END) AS DECIMAL(38,8)) AS month_9,
  CAST(SUM(CASE WHEN period = 10 THEN lbs END) AS DECIMAL(38,8)) AS month_10,
  CAST(SUM(CASE WHEN period = 11 THEN lbs END) AS DECIMAL(38,8)) AS month_11,
  CAST(SUM(CASE WHEN period = 12 THEN lbs END) AS DECIMAL(38,8)) AS month_12,
  CAST(SUM(CASE WHEN period = 13 THEN lbs END) AS DECIMAL(38,8)) AS month_13,
  CAST(SUM(CASE WHEN period = 14 THEN lbs END) AS DECIMAL(38,8)) AS month_14,
  CAST(SUM(CASE WHEN period = 15 THEN lbs END) AS DECIMAL(38,8)) AS month_15,
  CAST(SUM(CASE WHEN period = 16 THEN lbs END) AS DECIMAL(38,8)) AS month_16,
  CAST(SUM(CASE WHEN period = 17 THEN lbs END) AS DECIMAL(38,8)) AS month_17,
  CAST(SUM(CASE WHEN period = 18 THEN lbs END) AS DECIMAL(38,8)) AS month_18,
  CAST(SUM(CASE WHEN period = 19 THEN lbs END) AS DECIMAL(38,8)) AS month_19,
  CAST(SUM(CASE WHEN period = 20 THEN lbs END) AS DECIMAL(38,8)) AS month_20,
  CAST(SUM(CASE WHEN period = 21 THEN lbs END) AS DECIMAL(38,8)) AS month_21,
  CAST(SUM(CASE WHEN period = 22 THEN lbs END) AS DECIMAL(38,8)) AS month_22,
  CAST(SUM(CASE WHEN period = 23 THEN lbs END) AS DECIMAL(38,8)) AS month_23,
  CAST(SUM(CASE WHEN period = 24 THEN lbs END) AS DECIMAL(38,8)) AS month_24
  FROM cells GROUP BY sku)
SELECT CAST(row_number() OVER (ORDER BY sku) - 1 AS BIGINT) AS row_index, * FROM wide
