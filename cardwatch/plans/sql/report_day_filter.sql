WITH lines AS (
  SELECT DISTINCT trans_id, trans_date, amt, card_num, oper_type, oper_result, terminal,
         strptime(regexp_extract(file_name, '([0-9]{8})', 1), '%d%m%Y') AS file_day
  FROM feed_transactions
), facts AS (
  SELECT trans_id, strptime(trans_date, '%Y-%m-%d %H:%M:%S') AS trans_date, card_num, oper_type,
         CAST(replace(amt, ',', '.') AS DECIMAL(11, 2)) AS amt, oper_result, terminal
  FROM (SELECT *, row_number() OVER (PARTITION BY trans_id ORDER BY file_day) AS rn FROM lines)
  WHERE rn = 1
)
SELECT * FROM facts
WHERE trans_date >= TIMESTAMP '2025-02-14 00:00:00' AND trans_date < TIMESTAMP '2025-02-15 00:00:00'
