WITH e AS (
  SELECT enriched.*, facts.amt, date_trunc('day', facts.trans_date)::TIMESTAMP AS d
  FROM enriched JOIN facts USING (trans_id)
  WHERE client_id IS NOT NULL AND facts.trans_date >= TIMESTAMP '2025-01-31 23:00:00'
    AND facts.trans_date < TIMESTAMP '2025-03-03 00:00:00'
), s AS (
  SELECT *, lag(terminal_city) OVER w AS prev_city, lag(trans_date) OVER w AS prev_date
  FROM e WHERE passport_num IS NOT NULL
  WINDOW w AS (PARTITION BY passport_num ORDER BY trans_date, trans_id)
), hits AS (
  SELECT client_id, trans_id, amt, trans_date, '1' AS kind FROM e
  WHERE passport_valid_to < d OR EXISTS (
    SELECT 1 FROM blacklist b WHERE b.passport_num = e.passport_num AND b.entry_dt < e.d + INTERVAL 1 DAY)
  UNION ALL
  SELECT client_id, trans_id, amt, trans_date, '2' FROM e WHERE valid_to < d
  UNION ALL
  SELECT client_id, trans_id, amt, trans_date, '3' FROM s
  WHERE terminal_city <> prev_city AND date_diff('second', prev_date, trans_date) < 3600
), flagged AS (
  SELECT client_id, trans_id, amt, trans_date, count(*) FILTER (kind = '1') AS n1,
         count(*) FILTER (kind = '2') AS n2, count(*) FILTER (kind = '3') AS n3
  FROM hits WHERE trans_date >= TIMESTAMP '2025-02-01 00:00:00' GROUP BY ALL
)
SELECT client_id, sum(n1)::BIGINT AS passport_hits, sum(n2)::BIGINT AS contract_hits,
       sum(n3)::BIGINT AS city_hop_hits, count(*) AS flagged_transactions, sum(amt) AS flagged_amt,
       min(trans_date) AS first_event, max(trans_date) AS last_event
FROM flagged GROUP BY client_id
