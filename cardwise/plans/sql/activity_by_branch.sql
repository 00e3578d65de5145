, g AS (SELECT client_id, branch, count(*)::BIGINT AS count, count_if(active)::BIGINT AS active_count,
    round_even(100.0 * count_if(active) / count(*), 2) AS activation_pct,
    round_even((sum(total_swipes) / count(*))::DECIMAL(38, 10), 2)::DOUBLE AS avg_swipes,
    round_even((sum(total_spend) / count(*))::DECIMAL(38, 10), 2)::DOUBLE AS avg_spend
  FROM acc WHERE p_debit GROUP BY ALL)
SELECT * FROM g
UNION ALL
SELECT client_id, 'Total', sum(count)::BIGINT, sum(active_count)::BIGINT, round_even(sum(activation_pct), 2),
  round_even(avg(avg_swipes)::DECIMAL(38, 10), 2)::DOUBLE, round_even(avg(avg_spend)::DECIMAL(38, 10), 2)::DOUBLE FROM g GROUP BY client_id
