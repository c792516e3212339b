SELECT h.account_num, h.valid_to, h.client, h.effective_from,
       CASE WHEN h.effective_to = TIMESTAMP '2999-12-31 00:00:00' AND h.deleted_flg = 'N'
                 AND NOT EXISTS (SELECT 1 FROM bank_accounts a WHERE a.account = h.account_num)
            THEN TIMESTAMP '2025-02-02 03:00:00' - INTERVAL 1 SECOND ELSE h.effective_to END AS effective_to,
       h.deleted_flg
FROM dim_accounts_hist h
