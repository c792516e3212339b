WITH h AS (SELECT DISTINCT * FROM dim_clients_hist),
ch AS (
  SELECT DISTINCT client_id, last_name, first_name, patronymic, date_of_birth, passport_num, passport_valid_to,
         phone, coalesce(update_dt, create_dt) AS t
  FROM bank_clients
  WHERE coalesce(update_dt, create_dt) >
        (SELECT max(last_update) FROM meta_loading WHERE tablename = 'DIM_CLIENTS_HIST')
),
op AS (SELECT client_id, effective_from AS open_from FROM h WHERE effective_to = TIMESTAMP '2999-12-31 00:00:00'),
valid AS (SELECT ch.* FROM ch LEFT JOIN op USING (client_id) WHERE op.open_from IS NULL OR ch.t > op.open_from),
first_change AS (SELECT client_id, min(t) AS ft FROM valid GROUP BY client_id)
SELECT h.client_id, h.last_name, h.first_name, h.patronymic, h.date_of_birth, h.passport_num, h.passport_valid_to,
       h.phone, h.effective_from,
       CASE WHEN h.effective_to = TIMESTAMP '2999-12-31 00:00:00' AND f.ft IS NOT NULL
            THEN f.ft - INTERVAL 1 SECOND ELSE h.effective_to END AS effective_to,
       h.deleted_flg
FROM h LEFT JOIN first_change f USING (client_id)
UNION ALL
SELECT client_id, last_name, first_name, patronymic, date_of_birth, passport_num, passport_valid_to, phone,
       t AS effective_from,
       coalesce(lead(t) OVER (PARTITION BY client_id ORDER BY t) - INTERVAL 1 SECOND,
                TIMESTAMP '2999-12-31 00:00:00') AS effective_to,
       'N' AS deleted_flg
FROM valid
