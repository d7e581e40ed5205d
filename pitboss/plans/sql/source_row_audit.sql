-- Late: loaded at or after midnight UTC that begins gamingday + 2 days (compared as epoch microseconds).
SELECT 'device_day' AS table_name, count(*)::BIGINT AS row_count,
       count(*) FILTER (WHERE make_date(year, month, day) IS NULL)::BIGINT AS null_day_rows,
       count(*) FILTER (WHERE property IS NULL)::BIGINT AS null_property_rows,
       count(*) FILTER (WHERE make_date(year, month, day) IS NOT NULL
                        AND epoch_us(loaded_at) >= epoch_us(CAST(make_date(year, month, day) + 2 AS TIMESTAMP)))::BIGINT AS late_rows
FROM device_day
UNION ALL
SELECT 'rating', count(*), count(*) FILTER (WHERE make_date(year, month, day) IS NULL),
       count(*) FILTER (WHERE property IS NULL),
       count(*) FILTER (WHERE make_date(year, month, day) IS NOT NULL
                        AND epoch_us(loaded_at) >= epoch_us(CAST(make_date(year, month, day) + 2 AS TIMESTAMP)))
FROM rating
UNION ALL
SELECT 'patron_day', count(*), count(*) FILTER (WHERE make_date(year, month, day) IS NULL),
       count(*) FILTER (WHERE property IS NULL),
       count(*) FILTER (WHERE make_date(year, month, day) IS NOT NULL
                        AND epoch_us(loaded_at) >= epoch_us(CAST(make_date(year, month, day) + 2 AS TIMESTAMP)))
FROM patron_day
UNION ALL
SELECT 'signup', count(*), count(*) FILTER (WHERE signup_date IS NULL),
       count(*) FILTER (WHERE property IS NULL),
       count(*) FILTER (WHERE signup_date IS NOT NULL
                        AND epoch_us(loaded_at) >= epoch_us(CAST(signup_date + 2 AS TIMESTAMP)))
FROM signup
UNION ALL
SELECT 'table_shift', count(*), count(*) FILTER (WHERE make_date(year, month, day) IS NULL),
       count(*) FILTER (WHERE property IS NULL),
       count(*) FILTER (WHERE make_date(year, month, day) IS NOT NULL
                        AND epoch_us(loaded_at) >= epoch_us(CAST(make_date(year, month, day) + 2 AS TIMESTAMP)))
FROM table_shift
