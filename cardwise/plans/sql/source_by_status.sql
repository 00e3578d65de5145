, c AS (SELECT client_id, source, stat_code, count(*) AS n FROM acc WHERE p_ics GROUP BY ALL),
grid AS (SELECT r.client_id, r.source, k.stat_code, coalesce(c.n, 0) AS n
  FROM (SELECT DISTINCT client_id, source FROM c) r JOIN (SELECT DISTINCT client_id, stat_code FROM c) k USING (client_id)
  LEFT JOIN c USING (client_id, source, stat_code))
SELECT client_id, source, stat_code, n::BIGINT AS count FROM grid
UNION ALL SELECT client_id, 'Total', stat_code, sum(n)::BIGINT FROM grid GROUP BY ALL
UNION ALL SELECT client_id, source, 'Total', sum(n)::BIGINT FROM grid GROUP BY ALL
UNION ALL SELECT client_id, 'Total', 'Total', sum(n)::BIGINT FROM grid GROUP BY ALL
