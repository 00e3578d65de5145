, p AS (
  SELECT a.client_id,
    coalesce((SELECT max(x.sw) FROM act x WHERE x.file_id = a.file_id AND x.line_no = a.line_no AND x.m = a.open_month), 0) AS m1,
    coalesce((SELECT max(x.sw) FROM act x WHERE x.file_id = a.file_id AND x.line_no = a.line_no
      AND x.m = (a.open_month + INTERVAL 2 MONTH)::DATE), 0) AS m3
  FROM acc a
  WHERE a.p_cohort AND EXISTS (SELECT 1 FROM cwin w WHERE w.client_id = a.client_id AND w.m = (a.open_month + INTERVAL 2 MONTH)::DATE)),
per AS (SELECT client_id, count(*) AS n, count_if(m1 > 0 AND m3 > 0) AS fast, count_if(NOT (m3 > 0) AND NOT (m1 > 0)) AS never FROM p GROUP BY client_id),
br AS (
  SELECT client_id, branch, count(*) AS size, round_even(100.0 * count_if(active) / count(*), 2) AS rate, 0 AS src FROM acc WHERE p_cohort GROUP BY ALL
  UNION ALL
  SELECT client_id, branch, count(*), round_even(100.0 * count_if(active) / count(*), 2), 1 FROM acc WHERE p_debit GROUP BY ALL),
brs AS (SELECT * FROM br WHERE src = (SELECT min(src) FROM br b2 WHERE b2.client_id = br.client_id)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY client_id ORDER BY rate DESC, size DESC, branch) AS t,
    row_number() OVER (PARTITION BY client_id ORDER BY rate ASC, size DESC, branch) AS b FROM brs),
g AS (SELECT client_id, count(*) AS n_all, count_if(p_ics) AS n_ics, count_if(p_open) AS n_open, count_if(p_debit) AS n_debit,
    count_if(p_debit AND active) AS n_active, coalesce(sum(total_swipes) FILTER (WHERE p_debit), 0) AS sw,
    coalesce(sum(total_spend) FILTER (WHERE p_debit), 0) AS sp, coalesce(sum(total_spend) FILTER (WHERE p_debit AND active), 0) AS asp,
    max(interchange_rate)::DECIMAL(12, 8) AS rate FROM acc GROUP BY client_id),
h AS (SELECT *, round_even(100.0 * n_ics / n_all, 2) AS penetration,
    CASE WHEN n_debit = 0 THEN 0 ELSE round_even(100.0 * n_active / n_debit, 2) END AS active_rate FROM g)
SELECT h.client_id, n_ics::BIGINT AS ics_count, penetration, n_open::BIGINT AS open_count, active_rate, sw::BIGINT AS total_swipes,
  round_even(sp, 2)::DOUBLE AS total_spend, round_even(sp * rate, 2)::DOUBLE AS interchange,
  CASE WHEN n_active = 0 THEN 0 ELSE round_even(((n_debit - n_active) * (asp / n_active) * rate)::DECIMAL(38, 10), 2)::DOUBLE END AS revenue_at_risk,
  (SELECT branch FROM ranked r WHERE r.client_id = h.client_id AND t = 1) AS top_branch,
  (SELECT rate FROM ranked r WHERE r.client_id = h.client_id AND t = 1) AS top_branch_rate,
  (SELECT branch FROM ranked r WHERE r.client_id = h.client_id AND b = 1) AS bottom_branch,
  (SELECT rate FROM ranked r WHERE r.client_id = h.client_id AND b = 1) AS bottom_branch_rate,
  coalesce(round_even(100.0 * per.fast / per.n, 2), 0) AS fast_pct, coalesce(round_even(100.0 * per.never / per.n, 2), 0) AS never_pct,
  coalesce(per.never, 0)::BIGINT AS never_count,
  CASE WHEN penetration >= 70 THEN 'green' WHEN penetration >= 50 THEN 'yellow' ELSE 'red' END AS penetration_grade,
  CASE WHEN active_rate >= 50 THEN 'green' WHEN active_rate >= 30 THEN 'yellow' ELSE 'red' END AS active_grade
FROM h LEFT JOIN per USING (client_id)
