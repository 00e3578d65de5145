, c AS (SELECT client_id, open_month, source, count(*) AS n FROM acc WHERE p_ics AND date_opened IS NOT NULL GROUP BY ALL),
grid AS (SELECT m.client_id, m.open_month, s.source, coalesce(c.n, 0) AS n
  FROM (SELECT DISTINCT client_id, open_month FROM c) m JOIN (SELECT DISTINCT client_id, source FROM c) s USING (client_id)
  LEFT JOIN c USING (client_id, open_month, source))
SELECT client_id, open_month, source, n::BIGINT AS count FROM grid
UNION ALL SELECT client_id, open_month, 'Total', sum(n)::BIGINT FROM grid GROUP BY ALL
