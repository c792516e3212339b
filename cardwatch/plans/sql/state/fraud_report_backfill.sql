WITH s AS (
  SELECT *, lag(terminal_city) OVER w AS prev_city, lag(trans_date) OVER w AS prev_date
  FROM enriched WHERE client_id IS NOT NULL AND passport_num IS NOT NULL
  WINDOW w AS (PARTITION BY passport_num ORDER BY trans_date, trans_id)
), d AS (
  SELECT *, date_trunc('day', trans_date) AS day FROM enriched
  WHERE client_id IS NOT NULL
    AND trans_date >= TIMESTAMP '2025-02-01 00:00:00' AND trans_date < TIMESTAMP '2025-03-03 00:00:00'
)
SELECT trans_date, passport_num, fio, phone, '1', day FROM d
WHERE EXISTS (SELECT 1 FROM blacklist b WHERE b.passport_num = d.passport_num AND b.entry_dt < d.day + INTERVAL 1 DAY)
   OR passport_valid_to < day
UNION ALL
SELECT trans_date, passport_num, fio, phone, '2', day FROM d WHERE valid_to < day
UNION ALL
SELECT trans_date, passport_num, fio, phone, '3', date_trunc('day', trans_date) FROM s
WHERE trans_date >= TIMESTAMP '2025-02-01 00:00:00' AND trans_date < TIMESTAMP '2025-03-03 00:00:00'
  AND terminal_city IS NOT NULL AND prev_city IS NOT NULL AND terminal_city <> prev_city
  AND date_diff('second', prev_date, trans_date) < 3600
