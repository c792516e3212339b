-- state: 2025-02-02
WITH r AS (
  SELECT chain.*, t.terminal_city FROM chain LEFT JOIN terminals_h t ON t.terminal_id = chain.terminal
), n AS (
  SELECT *, lead(terminal_city) OVER w AS next_city, lead(trans_date) OVER w AS next_date FROM r
  WINDOW w AS (PARTITION BY passport_num ORDER BY trans_date NULLS LAST, trans_id NULLS FIRST,
               terminal_city NULLS LAST, fio NULLS FIRST, phone NULLS FIRST, client_id NULLS FIRST,
               account_num NULLS FIRST)
), c AS (
  SELECT * FROM n
  WHERE terminal_city IS NOT NULL AND next_city IS NOT NULL AND terminal_city <> next_city
    AND extract(minute FROM next_date - trans_date) < 60
), k AS (SELECT *, rank() OVER (PARTITION BY passport_num ORDER BY trans_date) AS num FROM c)
SELECT trans_date, passport_num, fio, phone, '3', TIMESTAMP '2025-02-02 00:00:00' FROM k
WHERE num = 2 AND date_trunc('day', trans_date) = TIMESTAMP '2025-02-02 00:00:00'
