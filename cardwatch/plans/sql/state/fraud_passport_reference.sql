SELECT trans_date, passport_num, fio, phone, '1', TIMESTAMP '2025-03-02 00:00:00' FROM chain
WHERE date_trunc('day', trans_date) = TIMESTAMP '2025-03-02 00:00:00'
  AND (passport_num IN (SELECT passport_num FROM blacklist)
       OR coalesce(passport_valid_to, TIMESTAMP '2999-12-31 00:00:00') < TIMESTAMP '2025-03-02 00:00:00')
