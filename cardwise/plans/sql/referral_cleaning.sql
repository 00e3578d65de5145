WITH x AS (SELECT * FROM referrals)
SELECT client_id,
  nullif(upper(regexp_replace(referrer_name, '^\s+|\s+$', '', 'g')), '') AS referrer,
  coalesce(try_strptime(regexp_replace(issue_date, '^\s+|\s+$', '', 'g'), '%Y-%m-%d'),
           try_strptime(regexp_replace(issue_date, '^\s+|\s+$', '', 'g'), '%m/%d/%Y'),
           try_strptime(regexp_replace(issue_date, '^\s+|\s+$', '', 'g'), '%Y-%m-%d %H:%M:%S'))::DATE AS issue_date,
  referral_code,
  nullif(upper(regexp_replace(purchase_manager, '^\s+|\s+$', '', 'g')), '') AS staff,
  branch,
  regexp_replace(account_holder, '^\s+|\s+$', '', 'g') AS holder,
  nullif(upper(regexp_replace(mrdb_account_hash, '^\s+|\s+$', '', 'g')), '') AS new_account,
  cert_id,
  CASE
    WHEN referral_code IS NULL THEN 'MANUAL'
    WHEN regexp_matches(regexp_replace(referral_code, '^\s+|\s+$', '', 'g'), '^(150A|120A|080A|100A|030A|020A)') THEN 'BRANCH_STANDARD'
    WHEN starts_with(regexp_replace(referral_code, '^\s+|\s+$', '', 'g'), 'PC') THEN 'DIGITAL_PROCESS'
    WHEN contains(upper(referral_code), 'EMAIL') THEN 'EMAIL'
    ELSE 'OTHER' END AS channel
FROM x
