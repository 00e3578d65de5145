, g AS (SELECT client_id, stat_code, count(*)::BIGINT AS count, round_even(avg(curr_bal)::DECIMAL(38, 10), 2)::DOUBLE AS avg_curr_bal
  FROM acc WHERE p_ics GROUP BY ALL),
s AS (SELECT *, round_even(100.0 * count / sum(count) OVER (PARTITION BY client_id), 2) AS pct FROM g)
SELECT * FROM s UNION ALL SELECT client_id, 'Total', sum(count)::BIGINT, round_even(avg(avg_curr_bal)::DECIMAL(38, 10), 2)::DOUBLE, 100.0
FROM s GROUP BY client_id
