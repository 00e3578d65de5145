WITH r AS (
  SELECT client_id, nullif(upper(regexp_replace(referrer_name, '^\s+|\s+$', '', 'g')), '') AS referrer,
    regexp_replace(account_holder, '^\s+|\s+$', '', 'g') AS holder,
    nullif(upper(regexp_replace(mrdb_account_hash, '^\s+|\s+$', '', 'g')), '') AS new_account
  FROM referrals),
s AS (SELECT client_id, referrer, CASE WHEN holder <> '' THEN regexp_split_to_array(holder, '\s+')[-1] END AS surname, new_account
  FROM r WHERE referrer IS NOT NULL)
SELECT client_id, referrer, surname,
  count(DISTINCT new_account) OVER (PARTITION BY client_id, referrer, surname)::BIGINT AS network_size FROM s
