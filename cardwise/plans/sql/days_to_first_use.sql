, f AS (
  SELECT a.client_id, a.date_opened,
    (SELECT min(w.m) FROM cwin w JOIN act x ON x.m = w.m
     WHERE w.client_id = a.client_id AND x.file_id = a.file_id AND x.line_no = a.line_no AND x.sw > 0) AS first_m
  FROM acc a WHERE a.p_debit AND a.n_window > 0),
b AS (
  SELECT client_id, CASE WHEN first_m IS NULL OR date_opened IS NULL THEN 'Never Used'
      WHEN greatest(first_m - date_opened, 0) <= 30 THEN '0-30 days'
      WHEN greatest(first_m - date_opened, 0) <= 60 THEN '31-60 days'
      WHEN greatest(first_m - date_opened, 0) <= 90 THEN '61-90 days'
      WHEN greatest(first_m - date_opened, 0) <= 180 THEN '91-180 days' ELSE '180+ days' END AS bucket FROM f),
n AS (SELECT client_id, count(*) AS n FROM b GROUP BY client_id),
k AS (SELECT * FROM (VALUES ('0-30 days'), ('31-60 days'), ('61-90 days'), ('91-180 days'), ('180+ days'), ('Never Used')) t(bucket))
SELECT n.client_id, k.bucket, (SELECT count(*) FROM b WHERE b.client_id = n.client_id AND b.bucket = k.bucket)::BIGINT AS count,
  round_even(100.0 * (SELECT count(*) FROM b WHERE b.client_id = n.client_id AND b.bucket = k.bucket) / n.n, 2) AS pct
FROM n, k
