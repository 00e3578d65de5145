, p AS (
  SELECT a.*,
    coalesce((SELECT max(x.sw) FROM act x WHERE x.file_id = a.file_id AND x.line_no = a.line_no AND x.m = a.open_month), 0) AS m1,
    coalesce((SELECT max(x.sw) FROM act x WHERE x.file_id = a.file_id AND x.line_no = a.line_no
      AND x.m = (a.open_month + INTERVAL 2 MONTH)::DATE), 0) AS m3
  FROM acc a
  WHERE a.p_cohort AND EXISTS (SELECT 1 FROM cwin w WHERE w.client_id = a.client_id AND w.m = (a.open_month + INTERVAL 2 MONTH)::DATE)),
c AS (SELECT *, CASE WHEN m1 > 0 AND m3 > 0 THEN 'Fast Activator' WHEN m1 = 0 AND m3 > 0 THEN 'Slow Burner'
    WHEN m1 > 0 AND m3 = 0 THEN 'One and Done' ELSE 'Never Activator' END AS persona FROM p),
g AS (SELECT client_id, branch, count_if(persona = 'Fast Activator')::BIGINT AS fast, count_if(persona = 'Slow Burner')::BIGINT AS slow,
    count_if(persona = 'One and Done')::BIGINT AS one_done, count_if(persona = 'Never Activator')::BIGINT AS never, count(*)::BIGINT AS total
  FROM c GROUP BY ALL),
s AS (SELECT *, round_even(100.0 * fast / total, 2) AS fast_pct FROM g)
SELECT * FROM s UNION ALL SELECT client_id, 'Total', sum(fast)::BIGINT, sum(slow)::BIGINT, sum(one_done)::BIGINT, sum(never)::BIGINT,
  sum(total)::BIGINT, 100.0 FROM s GROUP BY client_id
