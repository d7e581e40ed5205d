SELECT property, year, month, day, device_id, asset_num, play_count, coin_in, coin_out, jackpot,
       est_cash_drop, loaded_at
FROM device_day WHERE play_count > 0
