WITH variants AS (
  SELECT file_name, trans_id, count(*) AS n FROM (
    SELECT DISTINCT trans_id, trans_date, amt, card_num, oper_type, oper_result, terminal, file_name
    FROM feed_transactions) GROUP BY file_name, trans_id
), marked AS (
  SELECT l.*, v.n FROM feed_transactions l LEFT JOIN variants v USING (file_name, trans_id)
), faults AS (
  SELECT file_name, trans_id, trans_date, amt,
         [CASE WHEN trans_id IS NULL OR trim(trans_id) = '' OR trans_date IS NULL OR trim(trans_date) = ''
                    OR amt IS NULL OR trim(amt) = '' OR card_num IS NULL OR trim(card_num) = '' THEN 'missing' END,
          CASE WHEN trans_date IS NOT NULL AND try_strptime(trans_date, '%Y-%m-%d %H:%M:%S') IS NULL
               THEN 'bad_date' END,
          CASE WHEN amt IS NOT NULL AND (NOT regexp_full_match(amt, '[+-]?([0-9]+([.,][0-9]*)?|[.,][0-9]+)')
                    OR TRY_CAST(replace(amt, ',', '.') AS DECIMAL(11, 2)) IS NULL) THEN 'bad_amount' END,
          CASE WHEN trans_id IS NOT NULL AND n > 1 THEN 'conflict' END] AS reasons
  FROM marked
)
SELECT file_name, trans_id, trans_date, amt, reason
FROM (SELECT *, unnest(reasons) AS reason FROM faults) WHERE reason IS NOT NULL
