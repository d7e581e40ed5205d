SELECT property, make_date(year, month, day) AS gamingday,
       CAST(sum(coin_in) AS DECIMAL(38,2)) AS coin_in_total
FROM device_day GROUP BY 1, 2
