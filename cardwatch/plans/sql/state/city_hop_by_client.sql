WITH s AS (
  SELECT *, lag(terminal_city) OVER w AS prev_city, lag(trans_date) OVER w AS prev_date
  FROM enriched WHERE client_id IS NOT NULL
  WINDOW w AS (PARTITION BY client_id ORDER BY trans_date, trans_id)
)
SELECT trans_id, client_id, trans_date AS event_dt, passport_num AS passport, fio, phone, '3' AS event_type,
       date_trunc('day', trans_date)::TIMESTAMP AS report_dt
FROM s
WHERE terminal_city <> prev_city AND date_diff('second', prev_date, trans_date) < 3600
