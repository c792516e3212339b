WITH rows AS (
  SELECT passport_num, strptime(entry_dt, '%Y-%m-%d %H:%M:%S') AS entry_dt,
         strptime(regexp_extract(file_name, '([0-9]{8})', 1), '%d%m%Y') AS file_day
  FROM feed_blacklist
  WHERE passport_num IS NOT NULL
    AND strptime(regexp_extract(file_name, '([0-9]{8})', 1), '%d%m%Y') <= TIMESTAMP '2025-03-02 00:00:00'
)
SELECT min(entry_dt) AS entry_dt, passport_num FROM rows r
WHERE file_day = (SELECT min(file_day) FROM rows x WHERE x.passport_num = r.passport_num)
GROUP BY passport_num
