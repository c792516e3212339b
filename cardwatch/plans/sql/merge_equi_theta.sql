WITH ch AS (
  SELECT account AS account_num, coalesce(update_dt, create_dt) AS t FROM bank_accounts
  WHERE coalesce(update_dt, create_dt) >
        (SELECT max(last_update) FROM meta_loading WHERE tablename = 'DIM_ACCOUNTS_HIST')
)
SELECT h.account_num, h.valid_to, h.client, h.effective_from,
       CASE WHEN h.effective_to = TIMESTAMP '2999-12-31 00:00:00'
                 AND (SELECT min(t) FROM ch WHERE ch.account_num = h.account_num AND ch.t > h.effective_from) IS NOT NULL
            THEN (SELECT min(t) FROM ch WHERE ch.account_num = h.account_num AND ch.t > h.effective_from)
                 - INTERVAL 1 SECOND
            ELSE h.effective_to END AS effective_to,
       h.deleted_flg
FROM dim_accounts_hist h
