WITH names AS (
  SELECT file_name FROM feed_transactions UNION SELECT file_name FROM feed_blacklist
  UNION SELECT file_name FROM feed_terminals
)
SELECT file_name, try_strptime(nullif(regexp_extract(file_name, '([0-9]{8})', 1), ''), '%d%m%Y') AS batch_date
FROM names
