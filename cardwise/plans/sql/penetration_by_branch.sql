, g AS (SELECT client_id, branch, count(*)::BIGINT AS total_accounts, count_if(is_ics)::BIGINT AS ics_accounts,
    round_even(100.0 * count_if(is_ics) / count(*), 2) AS penetration FROM acc GROUP BY ALL)
SELECT * FROM g UNION ALL SELECT client_id, 'Total', sum(total_accounts)::BIGINT, sum(ics_accounts)::BIGINT, 100.0 FROM g GROUP BY client_id
