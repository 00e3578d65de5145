WITH r AS (
  SELECT client_id, nullif(upper(regexp_replace(referrer_name, '^\s+|\s+$', '', 'g')), '') AS referrer,
    coalesce(try_strptime(regexp_replace(issue_date, '^\s+|\s+$', '', 'g'), '%Y-%m-%d'),
             try_strptime(regexp_replace(issue_date, '^\s+|\s+$', '', 'g'), '%m/%d/%Y'),
             try_strptime(regexp_replace(issue_date, '^\s+|\s+$', '', 'g'), '%Y-%m-%d %H:%M:%S'))::DATE AS issue_date
  FROM referrals),
g AS (
  SELECT client_id, referrer, issue_date,
    CASE WHEN issue_date IS NOT NULL THEN (issue_date - lag(issue_date) OVER (PARTITION BY client_id, referrer, issue_date IS NULL ORDER BY issue_date))::INTEGER END AS gap_days
  FROM r WHERE referrer IS NOT NULL)
SELECT client_id, referrer, issue_date, gap_days, coalesce(gap_days BETWEEN 0 AND 14, false) AS burst FROM g
