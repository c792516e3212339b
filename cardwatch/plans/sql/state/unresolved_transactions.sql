SELECT * FROM (
  SELECT f.trans_id, f.trans_date, f.card_num, f.terminal, f.amt,
         CASE WHEN NOT EXISTS (SELECT 1 FROM cards_h c WHERE trim(c.card_num, ' ') = f.card_num
                               AND f.trans_date BETWEEN c.effective_from AND c.effective_to) THEN 'card'
              WHEN e.account_num IS NULL THEN 'account'
              WHEN e.client_id IS NULL THEN 'client'
              WHEN e.passport_num IS NULL THEN 'passport'
              WHEN e.terminal_city IS NULL THEN 'terminal' END AS missing
  FROM facts f JOIN enriched e USING (trans_id)
) WHERE missing IS NOT NULL
