SELECT dd.property, dd.year, dd.month, dd.day, dd.device_id, dd.asset_num, dd.play_count, dd.coin_in,
       dd.coin_out, dd.jackpot, dd.est_cash_drop, dd.loaded_at, z.zone_id, z.zone_name
FROM device_day dd
JOIN device d ON d.device_id = dd.device_id
JOIN gaming_zone z ON z.zone_id = d.zone_id
