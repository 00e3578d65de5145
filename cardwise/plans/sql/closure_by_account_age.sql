, t AS (SELECT client_id, CASE WHEN date_opened IS NULL THEN 0 ELSE coalesce(date_closed, DATE '2026-02-01') - date_opened END AS age FROM acc WHERE p_closed),
r AS (SELECT client_id, CASE WHEN age < 0 THEN NULL WHEN age <= 30 THEN '0-1 month' WHEN age <= 90 THEN '1-3 months'
    WHEN age <= 180 THEN '3-6 months' WHEN age <= 365 THEN '6-12 months' WHEN age <= 730 THEN '1-2 years'
    WHEN age <= 1825 THEN '2-5 years' WHEN age <= 3650 THEN '5-10 years' ELSE '10+ years' END AS age_range FROM t),
g AS (SELECT client_id, age_range, count(*)::BIGINT AS closed_count FROM r GROUP BY ALL),
s AS (SELECT *, round_even(100.0 * closed_count / sum(closed_count) OVER (PARTITION BY client_id), 2) AS pct FROM g)
SELECT * FROM s WHERE age_range IS NOT NULL
