-- Transactions with the card, account, client and terminal versions valid at their time.
SELECT f.trans_id, f.trans_date, f.card_num, a.account_num, a.valid_to, cl.client_id, cl.passport_num,
       cl.passport_valid_to,
       CASE WHEN cl.client_id IS NOT NULL THEN
            coalesce(cl.last_name, '') || ' ' || coalesce(cl.first_name, '') || ' ' || coalesce(cl.patronymic, '')
       END AS fio,
       cl.phone, f.terminal, t.terminal_city, f.oper_result
FROM facts f
LEFT JOIN cards_h c ON trim(c.card_num, ' ') = f.card_num
     AND f.trans_date BETWEEN c.effective_from AND c.effective_to
LEFT JOIN accounts_h a ON a.account_num = c.account_num
     AND f.trans_date BETWEEN a.effective_from AND a.effective_to
LEFT JOIN clients_h cl ON cl.client_id = a.client
     AND f.trans_date BETWEEN cl.effective_from AND cl.effective_to
LEFT JOIN terminals_h t ON t.terminal_id = f.terminal
     AND f.trans_date BETWEEN t.effective_from AND t.effective_to
