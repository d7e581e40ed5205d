SELECT property, make_date(year, month, day) AS gamingday,
       CAST(sum(coin_in) - sum(coin_out) - sum(jackpot) AS DECIMAL(38,2)) AS meter_win
FROM device_day GROUP BY 1, 2
