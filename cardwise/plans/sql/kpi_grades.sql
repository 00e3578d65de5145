, m1 AS (
  SELECT a.client_id,
    count_if(EXISTS (SELECT 1 FROM cwin w WHERE w.client_id = a.client_id AND w.m = a.open_month)) AS e,
    count_if(EXISTS (SELECT 1 FROM cwin w WHERE w.client_id = a.client_id AND w.m = a.open_month)
      AND coalesce((SELECT max(x.sw) FROM act x WHERE x.file_id = a.file_id AND x.line_no = a.line_no AND x.m = a.open_month), 0) > 0) AS k
  FROM acc a WHERE a.p_cohort GROUP BY a.client_id),
base AS (SELECT client_id, count(*) AS n, count_if(p_ics) AS i, count_if(p_debit) AS d, count_if(p_debit AND active) AS da FROM acc GROUP BY client_id),
v AS (
  SELECT b.client_id, 'activation' AS metric, CASE WHEN coalesce(m1.e, 0) = 0 THEN NULL ELSE round_even(100.0 * m1.k / m1.e, 2) END AS value, 60 AS g, 40 AS y
  FROM base b LEFT JOIN m1 USING (client_id)
  UNION ALL SELECT client_id, 'active', CASE WHEN d = 0 THEN 0 ELSE round_even(100.0 * da / d, 2) END, 50, 30 FROM base
  UNION ALL SELECT client_id, 'penetration', CASE WHEN n = 0 THEN 0 ELSE round_even(100.0 * i / n, 2) END, 70, 50 FROM base)
SELECT client_id, metric, value::DOUBLE AS value,
  CASE WHEN value IS NULL THEN 'gray' WHEN value >= g THEN 'green' WHEN value >= y THEN 'yellow' ELSE 'red' END AS grade FROM v
