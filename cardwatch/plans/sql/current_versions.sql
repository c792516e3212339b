SELECT DISTINCT card_num, account_num, effective_from FROM dim_cards_hist
WHERE effective_to = TIMESTAMP '2999-12-31 00:00:00' AND deleted_flg = 'N'
