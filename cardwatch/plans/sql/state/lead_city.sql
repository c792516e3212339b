SELECT trans_id, passport_num, terminal_city,
       lead(terminal_city) OVER (PARTITION BY passport_num ORDER BY trans_date, trans_id) AS next_city
FROM enriched
