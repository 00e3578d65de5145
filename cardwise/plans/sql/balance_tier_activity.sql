, t AS (SELECT *, CASE WHEN curr_bal <= 0 THEN '$0 or Less' WHEN curr_bal <= 1000 THEN '$0-$1K'
    WHEN curr_bal <= 5000 THEN '$1K-$5K' WHEN curr_bal <= 10000 THEN '$5K-$10K' WHEN curr_bal <= 25000 THEN '$10K-$25K'
    WHEN curr_bal <= 50000 THEN '$25K-$50K' WHEN curr_bal <= 100000 THEN '$50K-$100K' ELSE '$100K+' END AS balance_tier
  FROM acc WHERE p_debit),
g AS (SELECT client_id, balance_tier, count(*)::BIGINT AS count,
    round_even((sum(total_swipes) / count(*))::DECIMAL(38, 10), 1)::DOUBLE AS avg_swipes,
    round_even((sum(total_spend) / count(*))::DECIMAL(38, 10), 2)::DOUBLE AS avg_spend FROM t GROUP BY ALL)
SELECT *, round_even(100.0 * count / sum(count) OVER (PARTITION BY client_id), 2) AS pct FROM g
