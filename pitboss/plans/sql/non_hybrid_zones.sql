SELECT zone_id, zone_name FROM gaming_zone WHERE zone_name NOT IN ('ZONE W', 'WT')
