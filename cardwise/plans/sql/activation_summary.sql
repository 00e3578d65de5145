, ms AS (SELECT * FROM (VALUES ('M1', 0), ('M3', 2), ('M6', 5), ('M12', 11)) t(milestone, off)),
per AS (
  SELECT a.client_id, ms.milestone,
    EXISTS (SELECT 1 FROM cwin w WHERE w.client_id = a.client_id AND w.m = (a.open_month + to_months(ms.off))::DATE) AS obs,
    coalesce((SELECT max(x.sw) FROM act x WHERE x.file_id = a.file_id AND x.line_no = a.line_no
      AND x.m = (a.open_month + to_months(ms.off))::DATE), 0) AS sw
  FROM acc a, ms WHERE a.p_cohort)
SELECT client_id, milestone, count_if(obs)::BIGINT AS eligible, count_if(obs AND sw > 0)::BIGINT AS active,
  CASE WHEN count_if(obs) = 0 THEN NULL ELSE round_even(100.0 * count_if(obs AND sw > 0) / count_if(obs), 2) END AS rate
FROM per GROUP BY ALL
