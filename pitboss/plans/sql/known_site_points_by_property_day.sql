SELECT property, make_date(year, month, day) AS gamingday,
       CAST(sum(CASE WHEN site_id IN ('43', '56', '58', '197') THEN points_used END) AS BIGINT) AS points
FROM patron_day GROUP BY 1, 2
