SELECT property, patron_id, signup_date, CAST(signup_date - INTERVAL 3 DAY AS DATE) AS lookback_start
FROM signup
