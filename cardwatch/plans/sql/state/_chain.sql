-- Every client, account and card version chained to the transactions by key alone.
SELECT cl.client_id, cl.passport_num, cl.passport_valid_to,
       coalesce(cl.last_name, '') || ' ' || coalesce(cl.first_name, '') || ' ' || coalesce(cl.patronymic, '') AS fio,
       cl.phone, a.account_num, a.valid_to, trim(c.card_num, ' ') AS card_num, f.trans_id, f.trans_date, f.terminal
FROM clients_h cl
LEFT JOIN accounts_h a ON cl.client_id = a.client
LEFT JOIN cards_h c ON a.account_num = c.account_num
LEFT JOIN facts f ON trim(c.card_num, ' ') = f.card_num
