SELECT trans_id, file_name, amt AS amt_text, CAST(replace(amt, ',', '.') AS DECIMAL(11, 2)) AS amount
FROM feed_transactions
