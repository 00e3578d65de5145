WITH r AS (
  SELECT client_id,
    nullif(upper(regexp_replace(referrer_name, '^\s+|\s+$', '', 'g')), '') AS referrer,
    coalesce(try_strptime(regexp_replace(issue_date, '^\s+|\s+$', '', 'g'), '%Y-%m-%d'),
             try_strptime(regexp_replace(issue_date, '^\s+|\s+$', '', 'g'), '%m/%d/%Y'),
             try_strptime(regexp_replace(issue_date, '^\s+|\s+$', '', 'g'), '%Y-%m-%d %H:%M:%S'))::DATE AS issue_date,
    nullif(upper(regexp_replace(mrdb_account_hash, '^\s+|\s+$', '', 'g')), '') AS new_account,
    CASE
      WHEN referral_code IS NULL THEN 'MANUAL'
      WHEN regexp_matches(regexp_replace(referral_code, '^\s+|\s+$', '', 'g'), '^(150A|120A|080A|100A|030A|020A)') THEN 'BRANCH_STANDARD'
      WHEN starts_with(regexp_replace(referral_code, '^\s+|\s+$', '', 'g'), 'PC') THEN 'DIGITAL_PROCESS'
      WHEN contains(upper(referral_code), 'EMAIL') THEN 'EMAIL'
      ELSE 'OTHER' END AS channel
  FROM referrals),
rr AS (SELECT *, row_number() OVER () AS rid FROM r WHERE referrer IS NOT NULL),
ordered AS (
  SELECT *, lag(issue_date) OVER (PARTITION BY client_id, referrer ORDER BY issue_date, rid) AS prev
  FROM rr WHERE issue_date IS NOT NULL),
gaps AS (SELECT client_id, referrer, (issue_date - prev)::INTEGER AS gap FROM ordered),
base AS (
  SELECT client_id, referrer, count(*)::BIGINT AS referrals, count(DISTINCT new_account)::BIGINT AS unique_accounts,
    (max(issue_date) - min(issue_date) + 1)::INTEGER AS active_days, count(DISTINCT channel)::BIGINT AS channels
  FROM rr GROUP BY ALL),
gs AS (
  SELECT client_id, referrer, count_if(gap BETWEEN 0 AND 14)::BIGINT AS bursts, avg(gap) AS avg_gap
  FROM gaps GROUP BY ALL),
s AS (
  SELECT b.*, coalesce(g.bursts, 0)::BIGINT AS bursts, g.avg_gap, 1.0 / (g.avg_gap + 1.0) AS inv_gap
  FROM base b LEFT JOIN gs g USING (client_id, referrer)),
mm AS (
  SELECT *,
    (unique_accounts - min(unique_accounts) OVER w) / (max(unique_accounts) OVER w - min(unique_accounts) OVER w + 0.000001) AS m_ua,
    (bursts - min(bursts) OVER w) / (max(bursts) OVER w - min(bursts) OVER w + 0.000001) AS m_b,
    (channels - min(channels) OVER w) / (max(channels) OVER w - min(channels) OVER w + 0.000001) AS m_c,
    (inv_gap - min(inv_gap) OVER w) / (max(inv_gap) OVER w - min(inv_gap) OVER w + 0.000001) AS m_g,
    (active_days - min(active_days) OVER w) / (max(active_days) OVER w - min(active_days) OVER w + 0.000001) AS m_d
  FROM s WINDOW w AS (PARTITION BY client_id))
SELECT client_id, referrer, referrals, unique_accounts, active_days, bursts, avg_gap, channels,
  CASE WHEN avg_gap IS NOT NULL THEN 0.35 * m_ua + 0.25 * m_b + 0.20 * m_c + 0.10 * m_g + 0.10 * m_d END AS influence_score
FROM mm
