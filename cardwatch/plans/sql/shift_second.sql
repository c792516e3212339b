SELECT account_num, effective_from, effective_from - INTERVAL 1 SECOND AS prev_end,
       effective_to + INTERVAL 1 SECOND AS next_start
FROM dim_accounts_hist
