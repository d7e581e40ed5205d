SELECT 'device_day' AS table_name, (SELECT count(*) FROM device_day)::BIGINT AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM device_day))::BIGINT AS distinct_rows
UNION ALL SELECT 'device', (SELECT count(*) FROM device), (SELECT count(*) FROM (SELECT DISTINCT * FROM device))
UNION ALL SELECT 'gaming_zone', (SELECT count(*) FROM gaming_zone), (SELECT count(*) FROM (SELECT DISTINCT * FROM gaming_zone))
UNION ALL SELECT 'rating', (SELECT count(*) FROM rating), (SELECT count(*) FROM (SELECT DISTINCT * FROM rating))
UNION ALL SELECT 'patron', (SELECT count(*) FROM patron), (SELECT count(*) FROM (SELECT DISTINCT * FROM patron))
UNION ALL SELECT 'patron_day', (SELECT count(*) FROM patron_day), (SELECT count(*) FROM (SELECT DISTINCT * FROM patron_day))
UNION ALL SELECT 'signup', (SELECT count(*) FROM signup), (SELECT count(*) FROM (SELECT DISTINCT * FROM signup))
UNION ALL SELECT 'table_shift', (SELECT count(*) FROM table_shift), (SELECT count(*) FROM (SELECT DISTINCT * FROM table_shift))
