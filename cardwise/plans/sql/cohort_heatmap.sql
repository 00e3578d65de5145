, m AS (SELECT a.client_id, a.open_month, w.m AS month, a.file_id, a.line_no FROM acc a JOIN cwin w ON w.client_id = a.client_id WHERE a.p_cohort),
v AS (SELECT m.client_id, m.open_month, m.month, coalesce(x.sw, 0) AS sw
  FROM m LEFT JOIN act x ON x.file_id = m.file_id AND x.line_no = m.line_no AND x.m = m.month)
SELECT client_id, open_month, month, CASE WHEN month >= open_month THEN sum(sw) END::BIGINT AS swipes FROM v GROUP BY client_id, open_month, month
