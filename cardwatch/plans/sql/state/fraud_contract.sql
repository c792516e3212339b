SELECT trans_date AS event_dt, passport_num AS passport, fio, phone, '2' AS event_type,
       TIMESTAMP '2025-03-02 00:00:00' AS report_dt
FROM enriched
WHERE client_id IS NOT NULL
  AND trans_date >= TIMESTAMP '2025-03-02 00:00:00' AND trans_date < TIMESTAMP '2025-03-03 00:00:00'
  AND valid_to < TIMESTAMP '2025-03-02 00:00:00'
