, g AS (SELECT client_id, branch AS branch, count(*)::BIGINT AS closed_count FROM acc WHERE p_closed GROUP BY ALL),
s AS (SELECT *, round_even(100.0 * closed_count / sum(closed_count) OVER (PARTITION BY client_id), 2) AS pct FROM g)
SELECT * FROM s UNION ALL SELECT client_id, 'Total', sum(closed_count)::BIGINT, 100.0 FROM s GROUP BY client_id
