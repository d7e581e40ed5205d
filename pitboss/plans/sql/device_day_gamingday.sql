SELECT property, device_id, year, month, day, make_date(year, month, day) AS gamingday FROM device_day
