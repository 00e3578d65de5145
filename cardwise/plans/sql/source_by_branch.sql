, c AS (SELECT client_id, source, branch, count(*) AS n FROM acc WHERE p_open GROUP BY ALL),
grid AS (SELECT r.client_id, r.source, k.branch, coalesce(c.n, 0) AS n
  FROM (SELECT DISTINCT client_id, source FROM c) r JOIN (SELECT DISTINCT client_id, branch FROM c) k USING (client_id)
  LEFT JOIN c USING (client_id, source, branch))
SELECT client_id, source, branch, n::BIGINT AS count FROM grid
UNION ALL SELECT client_id, 'Total', branch, sum(n)::BIGINT FROM grid GROUP BY ALL
UNION ALL SELECT client_id, source, 'Total', sum(n)::BIGINT FROM grid GROUP BY ALL
UNION ALL SELECT client_id, 'Total', 'Total', sum(n)::BIGINT FROM grid GROUP BY ALL
