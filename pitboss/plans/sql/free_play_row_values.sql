SELECT property, gamingday, patron_id, site_id, points_used, noncashable_used, rate,
       points_used / rate AS points_value,
       points_used / rate + CAST(noncashable_used AS DOUBLE) AS free_play
FROM (
  SELECT property, make_date(year, month, day) AS gamingday, patron_id, site_id, points_used,
         noncashable_used,
         CAST(CASE WHEN site_id = '43' THEN 800 WHEN site_id = '56' THEN 400
                   WHEN site_id = '58' THEN 200 WHEN site_id = '197' THEN 300 END AS BIGINT) AS rate
  FROM patron_day
) t
