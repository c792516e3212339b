WITH marked AS (
  SELECT *, CASE WHEN account_num IS NOT DISTINCT FROM lag(account_num) OVER w
                  AND deleted_flg = lag(deleted_flg) OVER w
                  AND effective_from = lag(effective_to) OVER w + INTERVAL 1 SECOND THEN 0 ELSE 1 END AS starts
  FROM cards_h WINDOW w AS (PARTITION BY card_num ORDER BY effective_from)
), runs AS (
  SELECT *, sum(starts) OVER (PARTITION BY card_num ORDER BY effective_from) AS run FROM marked
)
SELECT card_num, account_num, min(effective_from) AS effective_from, max(effective_to) AS effective_to, deleted_flg
FROM runs GROUP BY card_num, account_num, deleted_flg, run
