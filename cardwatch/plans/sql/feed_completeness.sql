WITH names AS (
  SELECT file_name FROM feed_transactions UNION SELECT file_name FROM feed_blacklist
  UNION SELECT file_name FROM feed_terminals
), typed AS (
  SELECT file_name, regexp_extract(file_name, '^(transactions|passport_blacklist|terminals)_', 1) AS feed,
         CAST(try_strptime(nullif(regexp_extract(file_name, '([0-9]{8})', 1), ''), '%d%m%Y') AS DATE) AS batch_date
  FROM names
), dates AS (SELECT DISTINCT batch_date FROM typed WHERE feed <> '' AND batch_date IS NOT NULL),
feeds AS (SELECT unnest(['transactions', 'passport_blacklist', 'terminals']) AS feed)
SELECT f.feed, d.batch_date, CAST(count(t.file_name) AS BIGINT) AS n_files, count(t.file_name) = 1 AS ok
FROM dates d, feeds f
LEFT JOIN typed t ON t.feed = f.feed AND t.batch_date = d.batch_date
GROUP BY f.feed, d.batch_date
