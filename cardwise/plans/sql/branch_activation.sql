, g AS (SELECT client_id, branch, count(*)::BIGINT AS cohort_size, count_if(active)::BIGINT AS active_count,
    round_even(100.0 * count_if(active) / count(*), 2) AS activation_rate FROM acc WHERE p_cohort GROUP BY ALL)
SELECT * FROM g UNION ALL SELECT client_id, 'Total', sum(cohort_size)::BIGINT, sum(active_count)::BIGINT, round_even(sum(activation_rate), 2)
FROM g GROUP BY client_id
