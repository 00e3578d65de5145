, wr AS (SELECT client_id, m, row_number() OVER (PARTITION BY client_id ORDER BY m) AS i, count(*) OVER (PARTITION BY client_id) AS n FROM cwin),
h AS (
  SELECT a.client_id, a.file_id, a.line_no,
    coalesce(sum(x.sw) FILTER (WHERE wr.i <= wr.n // 2), 0) AS s1, coalesce(sum(x.sw) FILTER (WHERE wr.i > wr.n // 2), 0) AS s2
  FROM acc a JOIN wr ON wr.client_id = a.client_id
  LEFT JOIN act x ON x.file_id = a.file_id AND x.line_no = a.line_no AND x.m = wr.m
  WHERE a.p_debit AND a.n_window >= 4 GROUP BY ALL),
g AS (SELECT client_id, CASE WHEN s1 > 0 AND s2 > 0 THEN 'Active' WHEN s1 > 0 THEN 'Decayed' WHEN s2 > 0 THEN 'Late Activator'
  ELSE 'Never Active' END AS decay_class, count(*)::BIGINT AS count FROM h GROUP BY ALL)
SELECT *, round_even(100.0 * count / sum(count) OVER (PARTITION BY client_id), 2) AS pct FROM g
