, d AS (SELECT * FROM dump_rows QUALIFY row_number() OVER (PARTITION BY file_id, line_no) = 1)
SELECT c.file_id, c.client_id, count(d.line_no)::BIGINT AS rows,
  count_if(d.line_no IS NOT NULL AND (d.acct_number IS NULL OR regexp_replace(d.acct_number, '^\s+|\s+$', '', 'g') = ''))::BIGINT AS null_keys,
  (count(d.line_no) - count_if(d.line_no IS NOT NULL AND (d.acct_number IS NULL OR regexp_replace(d.acct_number, '^\s+|\s+$', '', 'g') = '')))::BIGINT AS valid_rows,
  CASE WHEN count(d.line_no) = 0 THEN 'error'
    WHEN count_if(d.line_no IS NOT NULL AND (d.acct_number IS NULL OR regexp_replace(d.acct_number, '^\s+|\s+$', '', 'g') = '')) > 0 THEN 'warning'
    ELSE 'ok' END AS status
FROM catalog c LEFT JOIN d USING (file_id) WHERE c.kind = 'dump' AND c.is_latest GROUP BY c.file_id, c.client_id
