WITH n AS (
  SELECT *, lead(terminal_city) OVER w AS next_city, lead(trans_date) OVER w AS next_date
  FROM enriched WHERE passport_num IS NOT NULL
  WINDOW w AS (PARTITION BY passport_num ORDER BY trans_date, trans_id)
), c AS (
  SELECT * FROM n
  WHERE terminal_city IS NOT NULL AND next_city IS NOT NULL AND terminal_city <> next_city
    AND date_diff('second', trans_date, next_date) < 3600
), k AS (SELECT *, rank() OVER (PARTITION BY passport_num ORDER BY trans_date) AS num FROM c)
SELECT trans_id, passport_num, trans_date FROM k WHERE num = 2
