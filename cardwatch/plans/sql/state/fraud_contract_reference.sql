SELECT trans_date, passport_num, fio, phone, '2', TIMESTAMP '2025-03-02 00:00:00' FROM chain
WHERE date_trunc('day', trans_date) = TIMESTAMP '2025-03-02 00:00:00'
  AND valid_to < TIMESTAMP '2025-03-02 00:00:00'
