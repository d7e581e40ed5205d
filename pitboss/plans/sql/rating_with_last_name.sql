SELECT r.rating_id, r.property, r.year, r.month, r.day, r.patron_id, r.device_id, r.device_type,
       r.game_id, r.status, r.seconds, r.cash_buy_in, r.total_buy_in, r.walk_with, r.loaded_at,
       p.last_name
FROM rating r JOIN patron p ON p.patron_id = r.patron_id
