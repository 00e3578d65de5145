, lf AS (SELECT file_id, client_id, month, kind FROM catalog WHERE is_latest AND kind IN ('ref', 'dm')),
lr AS (SELECT * FROM list_rows QUALIFY row_number() OVER (PARTITION BY file_id, line_no) = 1),
k AS (SELECT lf.client_id, lf.month, regexp_replace(lr.acct_key, '[^A-Za-z0-9]', '', 'g') AS acct_hash
  FROM lr JOIN lf USING (file_id)
  WHERE lr.acct_key IS NOT NULL AND regexp_replace(lr.acct_key, '^\s+|\s+$', '', 'g') NOT IN ('nan', 'None', 'NaN')),
merged AS (SELECT DISTINCT client_id, month, acct_hash FROM k WHERE acct_hash <> ''),
lookup AS (SELECT m.client_id, m.acct_hash FROM merged m WHERE m.month = (SELECT max(month) FROM merged x WHERE x.client_id = m.client_id)),
checks AS (SELECT c.file_id, count(d.line_no) AS n FROM catalog c
  LEFT JOIN (SELECT DISTINCT file_id, line_no FROM dump_rows) d USING (file_id) WHERE c.kind = 'dump' AND c.is_latest GROUP BY c.file_id),
dumpfile AS (SELECT client_id, arg_max(file_id, (month IS NOT NULL, coalesce(month, ''), file_id)) AS file_id
  FROM catalog WHERE kind = 'dump' AND is_latest AND file_id IN (SELECT file_id FROM checks WHERE n > 0) GROUP BY client_id),
dump AS (SELECT DISTINCT ON (d.file_id, d.line_no) f.client_id, nullif(regexp_replace(d.acct_number, '[^A-Za-z0-9]', '', 'g'), '') AS key
  FROM dump_rows d JOIN dumpfile f USING (file_id)),
nid AS (SELECT l.client_id, greatest(count(*) - (SELECT count(*) FROM dump d JOIN lookup l2 ON l2.client_id = d.client_id AND l2.acct_hash = d.key
    WHERE d.client_id = l.client_id), 0) AS n FROM lookup l GROUP BY l.client_id),
g AS (SELECT client_id, stat_code, count(*)::BIGINT AS count FROM acc WHERE p_ics GROUP BY ALL),
s AS (SELECT *, round_even(100.0 * count / sum(count) OVER (PARTITION BY client_id), 2) AS pct FROM g
  UNION ALL
  SELECT nid.client_id, 'Not in Data Dump', nid.n::BIGINT,
    coalesce(round_even(100.0 * nid.n / (SELECT sum(count) FROM g WHERE g.client_id = nid.client_id), 2), 0)
  FROM nid WHERE nid.n > 0 AND nid.client_id IN (SELECT client_id FROM cinfo))
SELECT client_id, stat_code, count, pct FROM s
UNION ALL SELECT client_id, 'Total', sum(count)::BIGINT, 100.0 FROM s GROUP BY client_id
