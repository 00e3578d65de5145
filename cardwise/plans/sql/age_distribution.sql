, t AS (SELECT client_id, CASE WHEN age_days < 0 THEN NULL WHEN age_days <= 30 THEN '0-1 month' WHEN age_days <= 90 THEN '1-3 months'
    WHEN age_days <= 180 THEN '3-6 months' WHEN age_days <= 365 THEN '6-12 months' WHEN age_days <= 730 THEN '1-2 years'
    WHEN age_days <= 1825 THEN '2-5 years' WHEN age_days <= 3650 THEN '5-10 years' ELSE '10+ years' END AS age_range
  FROM acc WHERE p_open),
g AS (SELECT client_id, age_range, count(*)::BIGINT AS count FROM t WHERE age_range IS NOT NULL GROUP BY ALL)
SELECT *, round_even(100.0 * count / sum(count) OVER (PARTITION BY client_id), 2) AS pct FROM g
