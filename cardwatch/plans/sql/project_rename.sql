SELECT account AS account_num, valid_to, client,
       coalesce(update_dt, create_dt) AS effective_from,
       TIMESTAMP '2999-12-31 00:00:00' AS effective_to, 'N' AS deleted_flg
FROM bank_accounts
