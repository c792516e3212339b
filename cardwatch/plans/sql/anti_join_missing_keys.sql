SELECT DISTINCT h.account_num, h.valid_to, h.client, h.effective_from
FROM dim_accounts_hist h
WHERE h.effective_to = TIMESTAMP '2999-12-31 00:00:00' AND h.deleted_flg = 'N'
  AND NOT EXISTS (SELECT 1 FROM bank_accounts a WHERE a.account = h.account_num)
