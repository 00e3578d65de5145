, lf AS (SELECT file_id, client_id, month, kind FROM catalog WHERE is_latest AND kind IN ('ref', 'dm')),
lr AS (SELECT * FROM list_rows QUALIFY row_number() OVER (PARTITION BY file_id, line_no) = 1),
k AS (
  SELECT lf.client_id, lf.month, lf.kind, lr.acct_key AS raw_key,
    regexp_replace(lr.acct_key, '[^A-Za-z0-9]', '', 'g') AS acct_hash
  FROM lr JOIN lf USING (file_id)
  WHERE lr.acct_key IS NOT NULL AND regexp_replace(lr.acct_key, '^\s+|\s+$', '', 'g') NOT IN ('nan', 'None', 'NaN'))
SELECT client_id, month, acct_hash,
  CASE WHEN bool_or(kind = 'ref') AND bool_or(kind = 'dm') THEN 'Both' WHEN bool_or(kind = 'ref') THEN 'REF' ELSE 'DM' END AS source,
  coalesce(min(raw_key) FILTER (WHERE kind = 'ref'), min(raw_key)) AS raw_key
FROM k WHERE acct_hash <> '' GROUP BY client_id, month, acct_hash
