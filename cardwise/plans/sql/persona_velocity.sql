, p AS (
  SELECT a.client_id, a.date_opened,
    (SELECT min(w.m) FROM cwin w WHERE w.client_id = a.client_id AND w.m >= a.date_opened) AS first_m,
    coalesce((SELECT max(x.sw) FROM act x WHERE x.file_id = a.file_id AND x.line_no = a.line_no AND x.m = a.open_month), 0) AS m1,
    coalesce((SELECT max(x.sw) FROM act x WHERE x.file_id = a.file_id AND x.line_no = a.line_no
      AND x.m = (a.open_month + INTERVAL 2 MONTH)::DATE), 0) AS m3
  FROM acc a
  WHERE a.p_cohort AND EXISTS (SELECT 1 FROM cwin w WHERE w.client_id = a.client_id AND w.m = (a.open_month + INTERVAL 2 MONTH)::DATE)),
c AS (SELECT client_id, CASE WHEN m1 > 0 AND m3 > 0 THEN 'Fast Activator' WHEN m1 = 0 AND m3 > 0 THEN 'Slow Burner'
    WHEN m1 > 0 AND m3 = 0 THEN 'One and Done' ELSE 'Never Activator' END AS persona,
    CASE WHEN first_m - date_opened <= 30 THEN '0-30 days' WHEN first_m - date_opened <= 60 THEN '31-60 days'
      WHEN first_m - date_opened <= 90 THEN '61-90 days' WHEN first_m - date_opened <= 180 THEN '91-180 days'
      WHEN first_m - date_opened > 180 THEN '180+ days' END AS bucket FROM p),
cl AS (SELECT DISTINCT client_id FROM c),
pn AS (SELECT cl.client_id, n.persona, (SELECT count(*) FROM c WHERE c.client_id = cl.client_id AND c.persona = n.persona) AS k
  FROM cl, (VALUES ('Fast Activator'), ('Slow Burner'), ('One and Done'), ('Never Activator')) n(persona)),
b AS (SELECT * FROM (VALUES ('0-30 days'), ('31-60 days'), ('61-90 days'), ('91-180 days'), ('180+ days')) t(bucket))
SELECT pn.client_id, pn.persona, b.bucket,
  (SELECT count(*) FROM c WHERE c.client_id = pn.client_id AND c.persona = pn.persona AND c.bucket = b.bucket)::BIGINT AS count,
  round_even(100.0 * (SELECT count(*) FROM c WHERE c.client_id = pn.client_id AND c.persona = pn.persona AND c.bucket = b.bucket) / pn.k, 2) AS pct
FROM pn, b WHERE pn.persona IN ('Fast Activator', 'Slow Burner') AND pn.k > 0
UNION ALL
SELECT client_id, persona, CASE WHEN persona = 'Never Activator' THEN 'N/A' ELSE 'All' END, k::BIGINT,
  CASE WHEN k > 0 THEN 100.0 ELSE 0.0 END
FROM pn WHERE persona IN ('One and Done', 'Never Activator') OR k = 0
