SELECT 'device' AS table_name, device_id AS id, count(*)::BIGINT AS copies,
       count(DISTINCT zone_id)::BIGINT AS zones
FROM device WHERE device_id IS NOT NULL GROUP BY device_id HAVING count(*) >= 2
UNION ALL
SELECT 'patron', patron_id, count(*), CAST(NULL AS BIGINT)
FROM patron WHERE patron_id IS NOT NULL GROUP BY patron_id HAVING count(*) >= 2
UNION ALL
SELECT 'gaming_zone', zone_id, count(*), CAST(NULL AS BIGINT)
FROM gaming_zone WHERE zone_id IS NOT NULL GROUP BY zone_id HAVING count(*) >= 2
