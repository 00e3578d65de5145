, g AS (SELECT client_id, source AS channel, CASE WHEN has_debit THEN 'Yes' ELSE 'No' END AS debit, count(*)::BIGINT AS count,
    round_even(avg(curr_bal)::DECIMAL(38, 10), 2)::DOUBLE AS avg_balance, sum(total_swipes)::BIGINT AS total_swipes,
    sum(total_spend) AS sp
  FROM acc WHERE p_open AND source IN ('DM', 'REF') GROUP BY ALL),
s AS (SELECT client_id, channel, debit, count, round_even(100.0 * count / sum(count) OVER (PARTITION BY client_id, channel), 2) AS pct,
    avg_balance, total_swipes, round_even((total_swipes / count)::DECIMAL(38, 10), 2)::DOUBLE AS avg_swipes,
    round_even(sp, 2)::DOUBLE AS total_spend, round_even((sp / count)::DECIMAL(38, 10), 2)::DOUBLE AS avg_spend FROM g)
SELECT * FROM s
UNION ALL SELECT client_id, channel, 'Total', sum(count)::BIGINT, 100.0, round_even(avg(avg_balance)::DECIMAL(38, 10), 2)::DOUBLE,
  sum(total_swipes)::BIGINT, round_even(avg(avg_swipes)::DECIMAL(38, 10), 2)::DOUBLE, sum(total_spend),
  round_even(avg(avg_spend)::DECIMAL(38, 10), 2)::DOUBLE FROM s GROUP BY client_id, channel
