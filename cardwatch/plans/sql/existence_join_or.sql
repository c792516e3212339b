WITH listed AS (SELECT DISTINCT passport_num FROM feed_blacklist WHERE passport_num IS NOT NULL),
h AS (SELECT DISTINCT * FROM dim_clients_hist)
SELECT h.client_id, h.effective_from, h.passport_num,
       h.passport_num IN (SELECT passport_num FROM listed) AS blacklisted
FROM h
WHERE h.passport_num IN (SELECT passport_num FROM listed)
   OR coalesce(h.passport_valid_to, TIMESTAMP '2999-12-31 00:00:00') < TIMESTAMP '2025-02-15 00:00:00'
