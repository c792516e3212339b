SELECT c.* FROM bank_clients c
WHERE coalesce(c.update_dt, c.create_dt) >
      (SELECT max(last_update) FROM meta_loading WHERE tablename = 'DIM_CLIENTS_HIST')
