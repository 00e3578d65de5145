, g AS (SELECT client_id, branch, count(*)::BIGINT AS accounts,
    round_even((avg(avg_bal))::DECIMAL(38, 10), 2) AS mean_avg_bal, round_even((avg(curr_bal))::DECIMAL(38, 10), 2) AS mean_curr_bal
  FROM acc WHERE p_open GROUP BY ALL),
t AS (SELECT * FROM g UNION ALL SELECT client_id, 'Total', sum(accounts)::BIGINT, sum(mean_avg_bal), sum(mean_curr_bal) FROM g GROUP BY client_id)
SELECT client_id, branch, accounts, mean_avg_bal::DOUBLE AS mean_avg_bal, mean_curr_bal::DOUBLE AS mean_curr_bal,
  (mean_curr_bal - mean_avg_bal)::DOUBLE AS change_amount,
  CASE WHEN mean_avg_bal = 0 THEN 0 ELSE round_even(100 * round_even(((mean_curr_bal - mean_avg_bal) / mean_avg_bal)::DECIMAL(38, 10), 2), 2)::DOUBLE END AS change_pct
FROM t
