, g AS (SELECT client_id, source AS channel, branch, count(*)::BIGINT AS count, count_if(has_debit)::BIGINT AS debit_count,
    round_even(avg(curr_bal)::DECIMAL(38, 10), 2)::DOUBLE AS avg_balance
  FROM acc WHERE p_open AND source IN ('DM', 'REF') GROUP BY ALL),
s AS (SELECT client_id, channel, branch, count, round_even(100.0 * count / sum(count) OVER (PARTITION BY client_id, channel), 2) AS pct,
    debit_count, round_even(100.0 * debit_count / count, 2) AS debit_pct, avg_balance FROM g)
SELECT * FROM s
UNION ALL SELECT client_id, channel, 'Total', sum(count)::BIGINT, 100.0, sum(debit_count)::BIGINT, 100.0,
  round_even(avg(avg_balance)::DECIMAL(38, 10), 2)::DOUBLE FROM s GROUP BY client_id, channel
