SELECT property, signup_date AS gamingday,
       CAST(count(patron_id) AS BIGINT) AS newsignups
FROM signup
WHERE last_name NOT LIKE 'Refused%' AND last_name NOT LIKE 'Unknown%'
GROUP BY 1, 2
