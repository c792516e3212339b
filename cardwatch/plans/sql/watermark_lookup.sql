SELECT max(last_update) AS last_update FROM meta_loading WHERE tablename = 'FACT_TRANSACTIONS'
