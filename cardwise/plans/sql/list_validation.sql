, lf AS (SELECT file_id FROM catalog WHERE is_latest AND kind IN ('ref', 'dm')),
lr AS (SELECT file_id, regexp_replace(acct_key, '^\s+|\s+$', '', 'g') AS v FROM list_rows
  WHERE file_id IN (SELECT file_id FROM lf) QUALIFY row_number() OVER (PARTITION BY file_id, line_no) = 1),
s AS (SELECT lf.file_id, count(lr.file_id)::BIGINT AS total_rows,
    count_if(lr.v IS NOT NULL AND lr.v NOT IN ('', 'nan', 'None', 'NaN')) AS nb,
    count_if(lr.v IS NOT NULL AND lr.v NOT IN ('', 'nan', 'None', 'NaN') AND length(lr.v) < 6) AS short,
    count(DISTINCT lr.v) FILTER (WHERE lr.v IS NOT NULL AND lr.v NOT IN ('', 'nan', 'None', 'NaN')) AS d
  FROM lf LEFT JOIN lr USING (file_id) GROUP BY lf.file_id),
f AS (
  SELECT file_id, 'error' AS severity, 'empty' AS "check", 0 AS n FROM s WHERE nb = 0
  UNION ALL SELECT file_id, 'warning', 'blank', total_rows - nb FROM s WHERE total_rows - nb > 0
  UNION ALL SELECT file_id, 'warning', 'short', short FROM s WHERE short > 0
  UNION ALL SELECT file_id, 'warning', 'repeated', nb - d FROM s WHERE nb - d > 0),
a AS (SELECT * FROM f UNION ALL SELECT file_id, 'ok', 'none', 0 FROM s WHERE file_id NOT IN (SELECT file_id FROM f))
SELECT a.file_id, a.severity, a."check", a.n::BIGINT AS n, s.total_rows, (s.nb - s.short)::BIGINT AS valid_rows FROM a JOIN s USING (file_id)
