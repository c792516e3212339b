SELECT client_id, coalesce(update_dt, create_dt) AS change_ts,
       coalesce(passport_valid_to, TIMESTAMP '2999-12-31 00:00:00') AS expiry
FROM bank_clients
