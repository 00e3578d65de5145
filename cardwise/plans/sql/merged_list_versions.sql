, f AS (SELECT c.file_id, c.client_id, c.month, c.kind, d.modified_at FROM catalog c JOIN deliveries d USING (file_id)
  WHERE c.kind IN ('ref', 'dm') AND c.client_id IS NOT NULL AND c.month IS NOT NULL),
k AS (SELECT DISTINCT file_id, regexp_replace(acct_key, '[^A-Za-z0-9]', '', 'g') AS acct_hash FROM list_rows
  WHERE acct_key IS NOT NULL AND regexp_replace(acct_key, '^\s+|\s+$', '', 'g') NOT IN ('nan', 'None', 'NaN')),
-- after each arrival, the last list of each kind so far
state AS (SELECT a.client_id, a.month, a.file_id, a.modified_at, b.kind, arg_max(b.file_id, (b.modified_at, b.file_id)) AS part
  FROM f a JOIN f b ON a.client_id = b.client_id AND a.month = b.month AND (b.modified_at, b.file_id) <= (a.modified_at, a.file_id) GROUP BY ALL),
m AS (SELECT s.client_id, s.month, s.file_id, s.modified_at, k.acct_hash, CASE WHEN count(*) = 2 THEN 'Both' ELSE upper(min(s.kind)) END AS source
  FROM state s JOIN k ON k.file_id = s.part WHERE k.acct_hash <> '' GROUP BY ALL),
v AS (SELECT client_id, month, file_id, row_number() OVER (PARTITION BY client_id, month ORDER BY modified_at, file_id)::INTEGER AS version
  FROM (SELECT DISTINCT client_id, month, file_id, modified_at FROM m)),
n AS (SELECT m.client_id, m.month, v.version, m.acct_hash, m.source FROM m JOIN v USING (client_id, month, file_id)),
c AS (SELECT coalesce(n.client_id, o.client_id) AS client_id, coalesce(n.month, o.month) AS month, coalesce(n.version, o.version + 1) AS version,
    count(n.source) AS total_keys, count_if(o.source IS NULL) AS added, count_if(n.source IS NULL) AS dropped, count_if(n.source <> o.source) AS source_changed
  FROM n FULL JOIN n o ON n.client_id = o.client_id AND n.month = o.month AND n.version = o.version + 1 AND n.acct_hash = o.acct_hash GROUP BY 1, 2, 3)
SELECT v.client_id, v.month, v.version, v.file_id, c.total_keys::BIGINT AS total_keys, c.added::BIGINT AS added, c.dropped::BIGINT AS dropped,
  coalesce(c.source_changed, 0)::BIGINT AS source_changed, v.version = max(v.version) OVER (PARTITION BY v.client_id, v.month) AS is_current
FROM v JOIN c USING (client_id, month, version)
