SELECT property, make_date(year, month, day) AS gamingday,
       CAST(count(DISTINCT patron_id) AS BIGINT) AS patrons
FROM rating GROUP BY 1, 2
