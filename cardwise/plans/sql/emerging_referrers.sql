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
rr AS (SELECT * FROM r WHERE referrer IS NOT NULL),
ordered AS (SELECT *, lag(issue_date) OVER (PARTITION BY client_id, referrer ORDER BY issue_date) AS prev FROM rr WHERE issue_date IS NOT NULL),
gaps AS (SELECT client_id, referrer, (issue_date - prev)::INTEGER AS gap FROM ordered),
base AS (SELECT client_id, referrer, count(DISTINCT new_account) AS ua, (max(issue_date) - min(issue_date) + 1) AS ad, count(DISTINCT channel) AS ch
  FROM rr GROUP BY ALL),
gs AS (SELECT client_id, referrer, count_if(gap BETWEEN 0 AND 14) AS b, avg(gap) AS ag FROM gaps GROUP BY ALL),
s AS (SELECT b.*, coalesce(g.b, 0) AS b, g.ag, 1.0 / (g.ag + 1.0) AS ig FROM base b LEFT JOIN gs g USING (client_id, referrer)),
sc AS (SELECT client_id, referrer, b, CASE WHEN ag IS NOT NULL THEN
    0.35 * (ua - min(ua) OVER w) / (max(ua) OVER w - min(ua) OVER w + 0.000001)
  + 0.25 * (b - min(b) OVER w) / (max(b) OVER w - min(b) OVER w + 0.000001)
  + 0.20 * (ch - min(ch) OVER w) / (max(ch) OVER w - min(ch) OVER w + 0.000001)
  + 0.10 * (ig - min(ig) OVER w) / (max(ig) OVER w - min(ig) OVER w + 0.000001)
  + 0.10 * (ad - min(ad) OVER w) / (max(ad) OVER w - min(ad) OVER w + 0.000001) END AS influence_score
  FROM s WINDOW w AS (PARTITION BY client_id))
SELECT client_id, referrer, b::BIGINT AS bursts, influence_score FROM sc WHERE b > 2
