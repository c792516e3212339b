WITH s AS (
  SELECT *, lag(terminal_city) OVER w AS prev_city, lag(trans_date) OVER w AS prev_date
  FROM enriched WHERE client_id IS NOT NULL AND passport_num IS NOT NULL
  WINDOW w AS (PARTITION BY passport_num ORDER BY trans_date, trans_id)
), d AS (
  SELECT * FROM enriched
  WHERE client_id IS NOT NULL
    AND trans_date >= TIMESTAMP '2025-03-02 00:00:00' AND trans_date < TIMESTAMP '2025-03-03 00:00:00'
)
SELECT trans_date, passport_num, fio, phone, '1', TIMESTAMP '2025-03-02 00:00:00' FROM d
WHERE passport_num IN (SELECT passport_num FROM blacklist WHERE entry_dt < TIMESTAMP '2025-03-03 00:00:00')
   OR passport_valid_to < TIMESTAMP '2025-03-02 00:00:00'
UNION ALL
SELECT trans_date, passport_num, fio, phone, '2', TIMESTAMP '2025-03-02 00:00:00' FROM d
WHERE valid_to < TIMESTAMP '2025-03-02 00:00:00'
UNION ALL
SELECT trans_date, passport_num, fio, phone, '3', TIMESTAMP '2025-03-02 00:00:00' FROM s
WHERE trans_date >= TIMESTAMP '2025-03-02 00:00:00' AND trans_date < TIMESTAMP '2025-03-03 00:00:00'
  AND terminal_city IS NOT NULL AND prev_city IS NOT NULL AND terminal_city <> prev_city
  AND date_diff('second', prev_date, trans_date) < 3600
