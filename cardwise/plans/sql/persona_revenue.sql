, p AS (
  SELECT a.*,
    coalesce((SELECT max(x.sw) FROM act x WHERE x.file_id = a.file_id AND x.line_no = a.line_no AND x.m = a.open_month), 0) AS m1,
    coalesce((SELECT max(x.sw) FROM act x WHERE x.file_id = a.file_id AND x.line_no = a.line_no
      AND x.m = (a.open_month + INTERVAL 2 MONTH)::DATE), 0) AS m3
  FROM acc a
  WHERE a.p_cohort AND EXISTS (SELECT 1 FROM cwin w WHERE w.client_id = a.client_id AND w.m = (a.open_month + INTERVAL 2 MONTH)::DATE)),
c AS (SELECT *, CASE WHEN m1 > 0 AND m3 > 0 THEN 'Fast Activator' WHEN m1 = 0 AND m3 > 0 THEN 'Slow Burner'
    WHEN m1 > 0 AND m3 = 0 THEN 'One and Done' ELSE 'Never Activator' END AS persona FROM p),
g AS (SELECT client_id, max(interchange_rate)::DECIMAL(12, 8) AS rate, sum(total_spend) AS sp,
    coalesce(sum(total_spend) FILTER (WHERE persona = 'Fast Activator'), 0) AS fsp, count_if(persona = 'Fast Activator') AS fn,
    coalesce(sum(total_spend) FILTER (WHERE persona = 'Slow Burner'), 0) AS ssp, count_if(persona = 'Slow Burner') AS sn,
    count_if(persona = 'Never Activator') AS nn FROM c GROUP BY client_id),
m AS (SELECT *, CASE WHEN sn = 0 THEN 0 ELSE round_even((ssp / sn)::DECIMAL(38, 10), 2) END AS savg FROM g)
SELECT client_id, metric, value FROM m, LATERAL (VALUES
  ('total_interchange', round_even(sp * rate, 2)::DOUBLE),
  ('fast_interchange', round_even(fsp * rate, 2)::DOUBLE),
  ('fast_share_pct', CASE WHEN sp = 0 THEN 0 ELSE round_even((100 * fsp / sp)::DECIMAL(38, 10), 2)::DOUBLE END),
  ('slow_interchange', round_even(ssp * rate, 2)::DOUBLE),
  ('fast_avg_spend', CASE WHEN fn = 0 THEN 0 ELSE round_even((fsp / fn)::DECIMAL(38, 10), 2)::DOUBLE END),
  ('slow_avg_spend', savg::DOUBLE),
  ('never_count', nn::DOUBLE),
  ('lift', round_even(0.25 * nn * savg * rate, 2)::DOUBLE)) v(metric, value)
