, dumps AS (SELECT file_id, client_id, month AS dump_month FROM catalog WHERE kind = 'dump' AND client_id IS NOT NULL),
a AS (SELECT x.file_id, x.line_no, d.client_id, d.dump_month,
    make_date(2000 + try_cast(substr(trim(x.month), 4, 2) AS INTEGER), list_position(['Jan', 'Feb', 'Mar', 'Apr', 'May', 'Jun', 'Jul', 'Aug', 'Sep', 'Oct', 'Nov', 'Dec'], substr(trim(x.month), 1, 3)), 1) AS m,
    coalesce(try_cast(trim(x.swipes) AS BIGINT), 0) AS sw, coalesce(try_cast(trim(x.spend) AS DECIMAL(18, 2)), 0) AS sp, x.swipes IS NOT NULL AS s_ok, x.spend IS NOT NULL AS p_ok
  FROM dump_activity x JOIN dumps d USING (file_id)),
covers AS (SELECT file_id, client_id, dump_month, m FROM a WHERE m IS NOT NULL GROUP BY ALL HAVING bool_or(s_ok) AND bool_or(p_ok)),
best AS (SELECT * FROM covers QUALIFY rank() OVER (PARTITION BY client_id, m ORDER BY coalesce(dump_month, '') DESC) = 1),
programme AS (SELECT file_id, line_no FROM dump_rows WHERE upper(trim(ics_account)) IN ('YES', 'Y', 'TRUE', '1')),
own AS (SELECT a.* FROM a JOIN programme USING (file_id, line_no)),
months AS (SELECT b.client_id, b.m, max(b.dump_month) AS dump_month, count(*) FILTER (WHERE o.sw > 0) AS active_accounts, coalesce(sum(o.sw), 0) AS swipes, coalesce(sum(o.sp), 0) AS spend
  FROM best b LEFT JOIN own o ON o.file_id = b.file_id AND o.m = b.m GROUP BY b.client_id, b.m),
span AS (SELECT client_id, unnest(generate_series(min(m), max(m), INTERVAL 1 MONTH))::DATE AS m FROM months GROUP BY client_id)
SELECT s.client_id, s.m AS month, x.dump_month, x.active_accounts::BIGINT AS active_accounts, x.swipes::BIGINT AS swipes, x.spend::DECIMAL(18, 2) AS spend,
  round_even((x.swipes - y.swipes)::DOUBLE / nullif(y.swipes, 0), 4) AS swipes_growth
FROM span s LEFT JOIN months x ON x.client_id = s.client_id AND x.m = s.m
LEFT JOIN months y ON y.client_id = s.client_id AND y.m = s.m - INTERVAL 12 MONTH
