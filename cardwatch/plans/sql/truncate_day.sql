SELECT DISTINCT trans_id, date_trunc('day', strptime(trans_date, '%Y-%m-%d %H:%M:%S')) AS trans_day
FROM (
  SELECT trans_id, trans_date,
         row_number() OVER (PARTITION BY trans_id
                            ORDER BY strptime(regexp_extract(file_name, '([0-9]{8})', 1), '%d%m%Y')) AS rn
  FROM feed_transactions)
WHERE rn = 1
