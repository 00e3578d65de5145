, lf AS (SELECT file_id, client_id, month, kind FROM catalog WHERE is_latest AND kind IN ('ref', 'dm')),
lr AS (SELECT * FROM list_rows QUALIFY row_number() OVER (PARTITION BY file_id, line_no) = 1),
k AS (SELECT lf.client_id, lf.month, lf.kind,
    CASE WHEN lr.acct_key IS NOT NULL AND regexp_replace(lr.acct_key, '^\s+|\s+$', '', 'g') NOT IN ('nan', 'None', 'NaN')
      THEN nullif(regexp_replace(lr.acct_key, '[^A-Za-z0-9]', '', 'g'), '') END AS acct_hash
  FROM lr JOIN lf USING (file_id)),
files AS (SELECT client_id, month, bool_or(kind = 'ref') AS has_ref, bool_or(kind = 'dm') AS has_dm FROM lf GROUP BY ALL)
SELECT f.month, f.client_id,
  CASE WHEN has_ref THEN 'Present' ELSE 'Missing' END AS ref_status,
  CASE WHEN has_dm THEN 'Present' ELSE 'Missing' END AS dm_status,
  (SELECT count(*) FROM k WHERE k.client_id = f.client_id AND k.month IS NOT DISTINCT FROM f.month AND k.kind = 'ref' AND k.acct_hash IS NOT NULL)::BIGINT AS ref_rows,
  (SELECT count(*) FROM k WHERE k.client_id = f.client_id AND k.month IS NOT DISTINCT FROM f.month AND k.kind = 'dm' AND k.acct_hash IS NOT NULL)::BIGINT AS dm_rows,
  (SELECT count(DISTINCT acct_hash) FROM k WHERE k.client_id = f.client_id AND k.month IS NOT DISTINCT FROM f.month)::BIGINT AS total_merged
FROM files f
