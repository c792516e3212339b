WITH s AS (
  SELECT *, lag(terminal_city) OVER w AS prev_city, lag(trans_date) OVER w AS prev_date
  FROM enriched WHERE client_id IS NOT NULL AND passport_num IS NOT NULL
  WINDOW w AS (PARTITION BY passport_num ORDER BY trans_date, trans_id)
)
SELECT trans_date AS event_dt, passport_num AS passport, fio, phone, '3' AS event_type,
       TIMESTAMP '2025-03-02 00:00:00' AS report_dt
FROM s
WHERE trans_date >= TIMESTAMP '2025-03-02 00:00:00' AND trans_date < TIMESTAMP '2025-03-03 00:00:00'
  AND terminal_city IS NOT NULL AND prev_city IS NOT NULL AND terminal_city <> prev_city
  AND date_diff('second', prev_date, trans_date) < 3600
