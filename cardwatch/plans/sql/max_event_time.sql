SELECT file_name, date_trunc('day', max(strptime(trans_date, '%Y-%m-%d %H:%M:%S'))) AS max_time
FROM feed_transactions GROUP BY file_name
UNION ALL
SELECT file_name, max(strptime(entry_dt, '%Y-%m-%d %H:%M:%S')) AS max_time
FROM feed_blacklist GROUP BY file_name
