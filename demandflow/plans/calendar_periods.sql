-- Periods of each boundary calendar.
WITH periods AS (
  SELECT a.calendar, a.seq AS period, strptime(a.bound_text, '%m/%d/%Y')::DATE AS period_start,
         strptime(b.bound_text, '%m/%d/%Y')::DATE AS period_end, a.bound_text AS start_text
  FROM period_bounds a JOIN period_bounds b ON a.calendar = b.calendar AND b.seq = a.seq + 1
)
SELECT calendar, CAST(period AS INTEGER) AS period, period_start, period_end, start_text FROM periods
