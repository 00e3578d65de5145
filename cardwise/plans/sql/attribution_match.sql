, lf AS (SELECT file_id, client_id, month, kind FROM catalog WHERE is_latest AND kind IN ('ref', 'dm')),
lr AS (SELECT * FROM list_rows QUALIFY row_number() OVER (PARTITION BY file_id, line_no) = 1),
k AS (SELECT lf.client_id, lf.month, regexp_replace(lr.acct_key, '[^A-Za-z0-9]', '', 'g') AS acct_hash, lf.kind
  FROM lr JOIN lf USING (file_id)
  WHERE lr.acct_key IS NOT NULL AND regexp_replace(lr.acct_key, '^\s+|\s+$', '', 'g') NOT IN ('nan', 'None', 'NaN')),
merged AS (SELECT client_id, month, acct_hash,
    CASE WHEN bool_or(kind = 'ref') AND bool_or(kind = 'dm') THEN 'Both' WHEN bool_or(kind = 'ref') THEN 'REF' ELSE 'DM' END AS source
  FROM k WHERE acct_hash <> '' GROUP BY ALL),
lookup AS (SELECT m.client_id, m.acct_hash, m.source FROM merged m WHERE m.month = (SELECT max(month) FROM merged x WHERE x.client_id = m.client_id)),
checks AS (SELECT c.file_id, count(d.line_no) AS n FROM catalog c
  LEFT JOIN (SELECT DISTINCT file_id, line_no FROM dump_rows) d USING (file_id) WHERE c.kind = 'dump' AND c.is_latest GROUP BY c.file_id),
dumpfile AS (SELECT client_id, arg_max(file_id, (month IS NOT NULL, coalesce(month, ''), file_id)) AS file_id
  FROM catalog WHERE kind = 'dump' AND is_latest AND file_id IN (SELECT file_id FROM checks WHERE n > 0) GROUP BY client_id),
dump AS (SELECT DISTINCT ON (d.file_id, d.line_no) d.file_id, d.line_no, f.client_id, d.acct_number,
    nullif(regexp_replace(d.acct_number, '[^A-Za-z0-9]', '', 'g'), '') AS key
  FROM dump_rows d JOIN dumpfile f USING (file_id))
SELECT d.file_id, d.line_no, d.client_id, d.acct_number, CASE WHEN l.source IS NULL THEN 'No' ELSE 'Yes' END AS ics_flag,
  coalesce(l.source, '') AS ics_source
FROM dump d LEFT JOIN lookup l ON l.client_id = d.client_id AND l.acct_hash = d.key
