, m AS (SELECT a.client_id, a.source AS channel, w.m AS month, a.file_id, a.line_no FROM acc a JOIN cwin w ON w.client_id = a.client_id
  WHERE a.p_debit AND a.source IN ('DM', 'REF')),
v AS (SELECT m.client_id, m.channel, m.month, coalesce(x.sw, 0) AS sw, coalesce(x.sp, 0) AS sp
  FROM m LEFT JOIN act x ON x.file_id = m.file_id AND x.line_no = m.line_no AND x.m = m.month)
, g AS (SELECT client_id, channel, month, sum(sw)::BIGINT AS total_swipes, round_even(sum(sp), 2)::DOUBLE AS total_spend,
  count_if(sw > 0)::BIGINT AS active_accounts FROM v GROUP BY ALL)
SELECT w.client_id, c.channel, w.m AS month, coalesce(total_swipes, 0) AS total_swipes, coalesce(total_spend, 0) AS total_spend, coalesce(active_accounts, 0) AS active_accounts
FROM cwin w CROSS JOIN (VALUES ('DM'), ('REF')) c(channel) LEFT JOIN g ON g.client_id = w.client_id AND g.month = w.m AND g.channel = c.channel
