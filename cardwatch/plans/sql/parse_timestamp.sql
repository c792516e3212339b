SELECT trans_id, file_name, strptime(trans_date, '%Y-%m-%d %H:%M:%S') AS trans_ts,
       strptime(regexp_extract(file_name, '([0-9]{8})', 1), '%d%m%Y') AS file_day
FROM feed_transactions
