, coh AS (SELECT * FROM acc WHERE p_cohort),
ms AS (SELECT * FROM (VALUES (1, 0), (3, 2), (6, 5), (12, 11)) AS t(k, off)),
per AS (
  SELECT c.client_id, c.open_month, c.file_id, c.line_no, c.curr_bal, ms.k,
    EXISTS (SELECT 1 FROM cwin w WHERE w.client_id = c.client_id AND w.m = (c.open_month + to_months(ms.off))::DATE) AS obs,
    coalesce((SELECT max(x.sw) FROM act x WHERE x.file_id = c.file_id AND x.line_no = c.line_no
      AND x.m = (c.open_month + to_months(ms.off))::DATE), 0) AS sw
  FROM coh c, ms),
g AS (
  SELECT client_id, open_month, k, count(*) AS size, bool_or(obs) AS obs, count_if(sw > 0) AS act, sum(curr_bal) AS bal
  FROM per GROUP BY ALL)
SELECT client_id, open_month, max(size)::BIGINT AS cohort_size, round_even((max(bal) / max(size))::DECIMAL(38, 10), 2)::DOUBLE AS avg_bal,
  max(CASE WHEN k = 1 AND obs THEN act END)::BIGINT AS active_m1,
  max(CASE WHEN k = 1 AND obs THEN round_even(100.0 * act / size, 2) END) AS activation_m1,
  max(CASE WHEN k = 3 AND obs THEN act END)::BIGINT AS active_m3,
  max(CASE WHEN k = 3 AND obs THEN round_even(100.0 * act / size, 2) END) AS activation_m3,
  max(CASE WHEN k = 6 AND obs THEN act END)::BIGINT AS active_m6,
  max(CASE WHEN k = 6 AND obs THEN round_even(100.0 * act / size, 2) END) AS activation_m6,
  max(CASE WHEN k = 12 AND obs THEN act END)::BIGINT AS active_m12,
  max(CASE WHEN k = 12 AND obs THEN round_even(100.0 * act / size, 2) END) AS activation_m12
FROM g GROUP BY client_id, open_month
