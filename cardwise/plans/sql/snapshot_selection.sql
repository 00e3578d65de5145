, lf AS (SELECT file_id, client_id, month, kind FROM catalog WHERE is_latest AND kind IN ('ref', 'dm')),
lr AS (SELECT * FROM list_rows QUALIFY row_number() OVER (PARTITION BY file_id, line_no) = 1),
k AS (SELECT lf.client_id, lf.month FROM lr JOIN lf USING (file_id)
  WHERE lr.acct_key IS NOT NULL AND regexp_replace(lr.acct_key, '^\s+|\s+$', '', 'g') NOT IN ('nan', 'None', 'NaN')
    AND regexp_replace(lr.acct_key, '[^A-Za-z0-9]', '', 'g') <> ''),
months AS (SELECT DISTINCT client_id, month FROM k),
dumps AS (SELECT client_id, arg_max(month, (month IS NOT NULL, coalesce(month, ''), file_id)) AS dump_month
  FROM catalog WHERE kind = 'dump' AND is_latest AND client_id IS NOT NULL GROUP BY client_id)
SELECT d.client_id, d.dump_month,
  CASE WHEN EXISTS (SELECT 1 FROM months m WHERE m.client_id = d.client_id AND m.month = d.dump_month) THEN d.dump_month
    ELSE (SELECT max(month) FROM months m WHERE m.client_id = d.client_id) END AS list_month
FROM dumps d
