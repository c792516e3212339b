WITH w AS (SELECT tablename, max(last_update) AS w FROM meta_loading GROUP BY tablename)
SELECT 'DIM_ACCOUNTS_HIST' AS tablename, max(coalesce(update_dt, create_dt)) AS max_change FROM bank_accounts
  WHERE coalesce(update_dt, create_dt) > (SELECT w FROM w WHERE tablename = 'DIM_ACCOUNTS_HIST')
UNION ALL
SELECT 'DIM_CARDS_HIST', max(coalesce(update_dt, create_dt)) FROM bank_cards
  WHERE coalesce(update_dt, create_dt) > (SELECT w FROM w WHERE tablename = 'DIM_CARDS_HIST')
UNION ALL
SELECT 'DIM_CLIENTS_HIST', max(coalesce(update_dt, create_dt)) FROM bank_clients
  WHERE coalesce(update_dt, create_dt) > (SELECT w FROM w WHERE tablename = 'DIM_CLIENTS_HIST')
