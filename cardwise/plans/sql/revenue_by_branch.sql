, g AS (SELECT client_id, branch, count(*)::BIGINT AS accounts, round_even(sum(total_spend), 2)::DOUBLE AS total_spend,
    round_even(sum(total_spend) * max(interchange_rate)::DECIMAL(12, 8), 2)::DOUBLE AS est_interchange,
    round_even((sum(total_spend) / count(*))::DECIMAL(38, 10), 2)::DOUBLE AS avg_spend
  FROM acc WHERE p_debit GROUP BY ALL)
SELECT * FROM g
UNION ALL SELECT client_id, 'Total', sum(accounts)::BIGINT, sum(total_spend), sum(est_interchange),
  round_even(avg(avg_spend)::DECIMAL(38, 10), 2)::DOUBLE FROM g GROUP BY client_id
