SELECT DISTINCT h.* FROM dim_accounts_hist h
WHERE h.account_num IN (
  SELECT account FROM bank_accounts
  WHERE coalesce(update_dt, create_dt) >
        (SELECT max(last_update) FROM meta_loading WHERE tablename = 'DIM_ACCOUNTS_HIST'))
