SELECT property, make_date(year, month, day) AS gamingday, CAST(count(asset_num) AS BIGINT) AS asset_rows
FROM device_day GROUP BY 1, 2
