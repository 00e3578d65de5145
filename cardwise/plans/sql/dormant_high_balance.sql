, g AS (SELECT client_id, count(*) AS n, count_if(NOT active) AS i, count_if(NOT active AND curr_bal >= 10000) AS d,
    coalesce(sum(curr_bal) FILTER (WHERE NOT active AND curr_bal >= 10000), 0) AS dbal, count_if(active) AS a,
    coalesce(sum(total_spend) FILTER (WHERE active), 0) AS asp, max(interchange_rate)::DECIMAL(12, 8) AS rate
  FROM acc WHERE p_debit GROUP BY client_id),
m AS (SELECT *, CASE WHEN a = 0 THEN 0 ELSE round_even((asp / a)::DECIMAL(38, 10), 2) END AS mas FROM g)
SELECT client_id, metric, value FROM m, LATERAL (VALUES
  ('accounts', n::DOUBLE), ('inactive', i::DOUBLE), ('dormant', d::DOUBLE),
  ('pct_dormant_of_inactive', CASE WHEN i = 0 THEN 0 ELSE round_even(100.0 * d / i, 2) END),
  ('dormant_balance_sum', round_even(dbal, 2)::DOUBLE),
  ('dormant_balance_mean', CASE WHEN d = 0 THEN 0 ELSE round_even((dbal / d)::DECIMAL(38, 10), 2)::DOUBLE END),
  ('mean_active_spend', mas::DOUBLE),
  ('dormant_potential', round_even(d * mas * rate, 2)::DOUBLE)) v(metric, value)
