SELECT 'device_day' AS table_name, 'device_id' AS column_name, count(f.device_id)::BIGINT AS checked_rows,
       count(*) FILTER (WHERE f.device_id IS NOT NULL AND f.device_id NOT IN (SELECT device_id FROM device WHERE device_id IS NOT NULL))::BIGINT AS orphan_rows
FROM device_day f
UNION ALL
SELECT 'rating', 'device_id', count(f.device_id),
       count(*) FILTER (WHERE f.device_id IS NOT NULL AND f.device_id NOT IN (SELECT device_id FROM device WHERE device_id IS NOT NULL))
FROM rating f
UNION ALL
SELECT 'rating', 'patron_id', count(f.patron_id),
       count(*) FILTER (WHERE f.patron_id IS NOT NULL AND f.patron_id NOT IN (SELECT patron_id FROM patron WHERE patron_id IS NOT NULL))
FROM rating f
UNION ALL
SELECT 'patron_day', 'patron_id', count(f.patron_id),
       count(*) FILTER (WHERE f.patron_id IS NOT NULL AND f.patron_id NOT IN (SELECT patron_id FROM patron WHERE patron_id IS NOT NULL))
FROM patron_day f
UNION ALL
SELECT 'signup', 'patron_id', count(f.patron_id),
       count(*) FILTER (WHERE f.patron_id IS NOT NULL AND f.patron_id NOT IN (SELECT patron_id FROM patron WHERE patron_id IS NOT NULL))
FROM signup f
UNION ALL
SELECT 'device', 'zone_id', count(f.zone_id),
       count(*) FILTER (WHERE f.zone_id IS NOT NULL AND f.zone_id NOT IN (SELECT zone_id FROM gaming_zone WHERE zone_id IS NOT NULL))
FROM device f
