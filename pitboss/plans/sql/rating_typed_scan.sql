SELECT rating_id, property, year, month, day, patron_id, device_id, device_type, game_id, status,
       seconds, cash_buy_in, total_buy_in, walk_with, loaded_at,
       make_date(year, month, day) AS gamingday
FROM rating
