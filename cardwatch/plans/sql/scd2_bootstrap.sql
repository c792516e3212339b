SELECT DISTINCT client_id, last_name, first_name, patronymic, date_of_birth, passport_num, passport_valid_to, phone,
       create_dt AS effective_from, TIMESTAMP '2999-12-31 00:00:00' AS effective_to, 'N' AS deleted_flg
FROM bank_clients
