SELECT rating_id, property, year, month, day, patron_id, device_id, device_type, game_id, status,
       seconds, cash_buy_in, total_buy_in, walk_with, loaded_at
FROM rating
WHERE status = 'CLOSED' AND patron_id <> 0 AND device_type IN (1, 2) AND game_id <> '5023'
