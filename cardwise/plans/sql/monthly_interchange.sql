, m AS (SELECT a.client_id, a.interchange_rate, w.m AS month, a.file_id, a.line_no FROM acc a JOIN cwin w ON w.client_id = a.client_id WHERE a.p_debit),
v AS (SELECT m.client_id, m.interchange_rate, m.month, coalesce(x.sw, 0) AS sw, coalesce(x.sp, 0) AS sp
  FROM m LEFT JOIN act x ON x.file_id = m.file_id AND x.line_no = m.line_no AND x.m = m.month)
, g AS (SELECT client_id, month, round_even(sum(sp), 2)::DOUBLE AS total_spend, sum(sw)::BIGINT AS total_swipes,
  round_even(round_even(sum(sp), 2) * max(interchange_rate)::DECIMAL(12, 8), 2)::DOUBLE AS est_interchange
FROM v GROUP BY ALL)
SELECT w.client_id, w.m AS month, coalesce(total_spend, 0) AS total_spend, coalesce(total_swipes, 0) AS total_swipes, coalesce(est_interchange, 0) AS est_interchange
FROM cwin w LEFT JOIN g ON g.client_id = w.client_id AND g.month = w.m
