WITH facts AS (
  SELECT trans_id, card_num FROM (
    SELECT trans_id, card_num,
           row_number() OVER (PARTITION BY trans_id
                              ORDER BY strptime(regexp_extract(file_name, '([0-9]{8})', 1), '%d%m%Y')) AS rn
    FROM feed_transactions) WHERE rn = 1
), c AS (SELECT DISTINCT * FROM dim_cards_hist)
SELECT c.card_num, c.account_num, c.effective_from, f.trans_id
FROM c JOIN facts f ON trim(c.card_num, ' ') = f.card_num
