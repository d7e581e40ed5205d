SELECT property, gamingday,
       sum(CASE WHEN rate IS NOT NULL THEN points_used / rate + noncashable_used END) AS allfspused,
       sum(points_used / rate) AS eprused
FROM (
  SELECT property, make_date(year, month, day) AS gamingday, points_used,
         CAST(noncashable_used AS DOUBLE) AS noncashable_used,
         CASE WHEN site_id = '43' THEN 800 WHEN site_id = '56' THEN 400
              WHEN site_id = '58' THEN 200 WHEN site_id = '197' THEN 300 END AS rate
  FROM patron_day
) t
GROUP BY 1, 2
