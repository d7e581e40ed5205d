SELECT property, patron_id, signup_date,
       strftime(signup_date, '%Y') AS year, strftime(signup_date, '%m') AS month,
       strftime(signup_date, '%d') AS day
FROM signup
