WITH g AS (
  SELECT trans_id, date_diff('second', trans_date,
         lead(trans_date) OVER (PARTITION BY passport_num ORDER BY trans_date, trans_id)) AS gap_seconds
  FROM enriched
)
SELECT trans_id, gap_seconds, CAST((gap_seconds // 60) % 60 AS INTEGER) AS minute_field
FROM g WHERE gap_seconds IS NOT NULL
