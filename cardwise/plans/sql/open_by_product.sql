, g AS (SELECT client_id, prod_code, count(*)::BIGINT AS count FROM acc WHERE p_open GROUP BY ALL),
s AS (SELECT *, round_even(100.0 * count / sum(count) OVER (PARTITION BY client_id), 2) AS pct FROM g)
SELECT client_id, prod_code, count, pct FROM s
UNION ALL SELECT client_id, 'Total', sum(count)::BIGINT, 100.0 FROM s GROUP BY client_id
