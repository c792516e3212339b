SELECT trans_id, passport_num,
       date_diff('second', trans_date, lead(trans_date) OVER (PARTITION BY passport_num ORDER BY trans_date, trans_id))
         AS gap_seconds
FROM enriched
