SELECT trans_id, trans_date, card_num, account_num, valid_to, client_id, passport_num, passport_valid_to, fio, phone,
       terminal, terminal_city
FROM enriched
