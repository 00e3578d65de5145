, p AS (
  SELECT a.client_id, a.file_id, a.line_no,
    coalesce((SELECT max(x.sw) FROM act x WHERE x.file_id = a.file_id AND x.line_no = a.line_no AND x.m = a.open_month), 0) AS m1,
    coalesce((SELECT max(x.sw) FROM act x WHERE x.file_id = a.file_id AND x.line_no = a.line_no
      AND x.m = (a.open_month + INTERVAL 2 MONTH)::DATE), 0) AS m3
  FROM acc a
  WHERE a.p_cohort AND EXISTS (SELECT 1 FROM cwin w WHERE w.client_id = a.client_id AND w.m = (a.open_month + INTERVAL 2 MONTH)::DATE)),
c AS (
  SELECT client_id, CASE WHEN m1 > 0 AND m3 > 0 THEN 'Fast Activator' WHEN m1 = 0 AND m3 > 0 THEN 'Slow Burner'
    WHEN m1 > 0 AND m3 = 0 THEN 'One and Done' ELSE 'Never Activator' END AS persona, m1, m3 FROM p),
g AS (SELECT client_id, persona, count(*)::BIGINT AS account_count, sum(m1)::BIGINT AS total_m1_swipes,
  sum(m3)::BIGINT AS total_m3_swipes FROM c GROUP BY ALL)
SELECT *, round_even(100.0 * account_count / sum(account_count) OVER (PARTITION BY client_id), 2) AS pct FROM g
