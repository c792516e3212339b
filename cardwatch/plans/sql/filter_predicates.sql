SELECT * FROM bank_accounts
WHERE valid_to < TIMESTAMP '2025-02-15 00:00:00' AND (update_dt IS NULL OR update_dt > create_dt)
