SELECT c.card_num, c.account_num, a.valid_to, a.client AS client_id, l.last_name, l.first_name, l.patronymic,
       l.passport_num, l.passport_valid_to, l.phone
FROM cards_h c
LEFT JOIN accounts_h a ON a.account_num = c.account_num AND a.deleted_flg = 'N'
     AND TIMESTAMP '2025-02-15 12:00:00' BETWEEN a.effective_from AND a.effective_to
LEFT JOIN clients_h l ON l.client_id = a.client AND l.deleted_flg = 'N'
     AND TIMESTAMP '2025-02-15 12:00:00' BETWEEN l.effective_from AND l.effective_to
WHERE c.deleted_flg = 'N' AND TIMESTAMP '2025-02-15 12:00:00' BETWEEN c.effective_from AND c.effective_to
