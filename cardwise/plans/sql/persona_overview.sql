, p AS (
  SELECT a.client_id, a.total_spend, a.curr_bal,
    coalesce((SELECT max(x.sw) FROM act x WHERE x.file_id = a.file_id AND x.line_no = a.line_no AND x.m = a.open_month), 0) AS m1,
    coalesce((SELECT max(x.sw) FROM act x WHERE x.file_id = a.file_id AND x.line_no = a.line_no
      AND x.m = (a.open_month + INTERVAL 2 MONTH)::DATE), 0) AS m3
  FROM acc a
  WHERE a.p_cohort AND EXISTS (SELECT 1 FROM cwin w WHERE w.client_id = a.client_id AND w.m = (a.open_month + INTERVAL 2 MONTH)::DATE)),
c AS (SELECT *, CASE WHEN m1 > 0 AND m3 > 0 THEN 'Fast Activator' WHEN m1 = 0 AND m3 > 0 THEN 'Slow Burner'
    WHEN m1 > 0 AND m3 = 0 THEN 'One and Done' ELSE 'Never Activator' END AS persona FROM p),
names AS (SELECT * FROM (VALUES ('Fast Activator'), ('Slow Burner'), ('One and Done'), ('Never Activator')) t(persona)),
cl AS (SELECT client_id, count(*) AS n FROM c GROUP BY client_id),
g AS (SELECT cl.client_id, names.persona, cl.n,
    count(c.persona) AS k, coalesce(sum(c.m1), 0) AS m1, coalesce(sum(c.m3), 0) AS m3,
    coalesce(sum(c.total_spend), 0) AS sp, coalesce(sum(c.curr_bal), 0) AS bal
  FROM cl CROSS JOIN names LEFT JOIN c ON c.client_id = cl.client_id AND c.persona = names.persona GROUP BY ALL)
SELECT client_id, persona, k::BIGINT AS account_count, round_even(100.0 * k / n, 2) AS pct,
  m1::BIGINT AS total_m1_swipes, CASE WHEN k = 0 THEN 0 ELSE round_even((m1 / k)::DECIMAL(38, 10), 2)::DOUBLE END AS avg_m1_swipes,
  m3::BIGINT AS total_m3_swipes, CASE WHEN k = 0 THEN 0 ELSE round_even((m3 / k)::DECIMAL(38, 10), 2)::DOUBLE END AS avg_m3_swipes,
  round_even(sp, 2)::DOUBLE AS total_spend, CASE WHEN k = 0 THEN 0 ELSE round_even((bal / k)::DECIMAL(38, 10), 2)::DOUBLE END AS avg_balance
FROM g
