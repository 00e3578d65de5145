, g AS (SELECT client_id, count(file_id) AS n, coalesce(count_if(active), 0) AS a, coalesce(sum(total_swipes), 0) AS sw,
    coalesce(sum(total_spend), 0) AS sp, sum(curr_bal) AS bal, coalesce(sum(curr_bal) FILTER (WHERE active), 0) AS abal
  FROM (SELECT DISTINCT client_id FROM acc) c LEFT JOIN (SELECT * FROM acc WHERE p_debit) d USING (client_id) GROUP BY client_id)
SELECT client_id, metric, value FROM g,
  LATERAL (VALUES
    ('accounts', n::DOUBLE), ('active', a::DOUBLE),
    ('pct_active', CASE WHEN n = 0 THEN 0 ELSE round_even(100.0 * a / n, 2) END),
    ('swipes', sw::DOUBLE), ('spend', round_even(sp, 2)::DOUBLE),
    ('swipes_per_account', CASE WHEN n = 0 THEN 0 ELSE round_even((sw / n)::DECIMAL(38, 10), 2)::DOUBLE END),
    ('spend_per_account', CASE WHEN n = 0 THEN 0 ELSE round_even((sp / n)::DECIMAL(38, 10), 2)::DOUBLE END),
    ('swipes_per_active', CASE WHEN a = 0 THEN 0 ELSE round_even((sw / a)::DECIMAL(38, 10), 2)::DOUBLE END),
    ('spend_per_active', CASE WHEN a = 0 THEN 0 ELSE round_even((sp / a)::DECIMAL(38, 10), 2)::DOUBLE END),
    ('spend_per_swipe', CASE WHEN sw = 0 THEN 0 ELSE round_even((sp / sw)::DECIMAL(38, 10), 2)::DOUBLE END),
    ('avg_balance', CASE WHEN n = 0 THEN 0 ELSE round_even((bal / n)::DECIMAL(38, 10), 2)::DOUBLE END),
    ('avg_balance_active', CASE WHEN a = 0 THEN 0 ELSE round_even((abal / a)::DECIMAL(38, 10), 2)::DOUBLE END)) AS v(metric, value)
