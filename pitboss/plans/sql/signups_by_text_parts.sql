SELECT property, strftime(signup_date, '%Y') AS year, strftime(signup_date, '%m') AS month,
       strftime(signup_date, '%d') AS day, CAST(count(patron_id) AS BIGINT) AS newsignups
FROM signup GROUP BY 1, 2, 3, 4
