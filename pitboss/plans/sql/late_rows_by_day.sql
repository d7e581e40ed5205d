-- Cutoff: midnight UTC seven days before the report clock (compared as epoch microseconds).
WITH facts AS (
  SELECT 'device_day' AS table_name, property, make_date(year, month, day) AS gamingday, loaded_at FROM device_day
  UNION ALL SELECT 'rating', property, make_date(year, month, day), loaded_at FROM rating
  UNION ALL SELECT 'patron_day', property, make_date(year, month, day), loaded_at FROM patron_day
  UNION ALL SELECT 'signup', property, signup_date, loaded_at FROM signup
  UNION ALL SELECT 'table_shift', property, make_date(year, month, day), loaded_at FROM table_shift
)
SELECT f.table_name, f.property, f.gamingday, count(*)::BIGINT AS late_rows, max(f.loaded_at) AS last_loaded_at
FROM facts f
WHERE epoch_us(f.loaded_at) > (SELECT epoch_us(CAST(as_of - INTERVAL 7 DAY AS TIMESTAMP)) FROM {{report_clock}} c)
  AND f.gamingday < (SELECT CAST(as_of - INTERVAL 7 DAY AS DATE) FROM {{report_clock}} c)
GROUP BY 1, 2, 3
