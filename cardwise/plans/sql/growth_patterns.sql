, ms AS (SELECT * FROM (VALUES (1, 0), (3, 2), (6, 5), (12, 11)) t(k, off)),
per AS (
  SELECT a.client_id, a.open_month, a.file_id, a.line_no, ms.k,
    EXISTS (SELECT 1 FROM cwin w WHERE w.client_id = a.client_id AND w.m = (a.open_month + to_months(ms.off))::DATE) AS obs,
    coalesce((SELECT max(x.sw) FROM act x WHERE x.file_id = a.file_id AND x.line_no = a.line_no
      AND x.m = (a.open_month + to_months(ms.off))::DATE), 0) AS sw
  FROM acc a, ms WHERE a.p_cohort),
g AS (SELECT client_id, open_month, count(*) FILTER (WHERE k = 1) AS size,
    CASE WHEN bool_or(obs) FILTER (WHERE k = 1) THEN sum(sw) FILTER (WHERE k = 1) END AS s1,
    CASE WHEN bool_or(obs) FILTER (WHERE k = 3) THEN sum(sw) FILTER (WHERE k = 3) END AS s3,
    CASE WHEN bool_or(obs) FILTER (WHERE k = 6) THEN sum(sw) FILTER (WHERE k = 6) END AS s6,
    CASE WHEN bool_or(obs) FILTER (WHERE k = 12) THEN sum(sw) FILTER (WHERE k = 12) END AS s12
  FROM per GROUP BY ALL)
SELECT client_id, open_month, size::BIGINT AS cohort_size, s1::BIGINT AS swipes_m1, s3::BIGINT AS swipes_m3, s6::BIGINT AS swipes_m6,
  s12::BIGINT AS swipes_m12,
  CASE WHEN s1 > 0 AND s3 IS NOT NULL THEN round_even(((s3 - s1) / s1)::DECIMAL(38, 10), 4)::DOUBLE END AS growth_m1_m3,
  CASE WHEN s3 > 0 AND s6 IS NOT NULL THEN round_even(((s6 - s3) / s3)::DECIMAL(38, 10), 4)::DOUBLE END AS growth_m3_m6,
  CASE WHEN s6 > 0 AND s12 IS NOT NULL THEN round_even(((s12 - s6) / s6)::DECIMAL(38, 10), 4)::DOUBLE END AS growth_m6_m12
FROM g
