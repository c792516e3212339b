WITH earlier AS (
  SELECT DISTINCT passport_num FROM feed_blacklist
  WHERE passport_num IS NOT NULL
    AND strptime(regexp_extract(file_name, '([0-9]{8})', 1), '%d%m%Y') < TIMESTAMP '2025-02-15 00:00:00'
)
SELECT entry_dt, passport_num FROM feed_blacklist b
WHERE strptime(regexp_extract(file_name, '([0-9]{8})', 1), '%d%m%Y') = TIMESTAMP '2025-02-15 00:00:00'
  AND NOT EXISTS (SELECT 1 FROM earlier e WHERE e.passport_num = b.passport_num)
