SELECT client_id, count(*)::BIGINT AS n_all, count_if(p_ics)::BIGINT AS n_ics, count_if(p_open)::BIGINT AS n_open,
  count_if(p_debit)::BIGINT AS n_debit, count_if(p_closed)::BIGINT AS n_closed, count_if(p_cohort)::BIGINT AS n_cohort,
  max(n_window)::BIGINT AS window_months, max(window_start) AS window_start
FROM acc GROUP BY client_id
