, g AS (SELECT client_id, count(file_id) AS n, coalesce(count_if(active), 0) AS a, coalesce(sum(total_spend), 0) AS sp,
    coalesce(sum(total_spend) FILTER (WHERE active), 0) AS asp, coalesce(max(interchange_rate), 0)::DECIMAL(12, 8) AS rate
  FROM (SELECT DISTINCT client_id FROM acc) c LEFT JOIN (SELECT * FROM acc WHERE p_debit) d USING (client_id) GROUP BY client_id)
SELECT client_id, metric, value FROM g, LATERAL (VALUES
  ('interchange', round_even(sp * rate, 2)::DOUBLE),
  ('interchange_per_active', CASE WHEN a = 0 THEN 0 ELSE round_even((sp * rate / a)::DECIMAL(38, 10), 2)::DOUBLE END),
  ('inactive_count', (n - a)::DOUBLE),
  ('revenue_at_risk', CASE WHEN a = 0 THEN 0 ELSE round_even(((n - a) * (asp / a) * rate)::DECIMAL(38, 10), 2)::DOUBLE END),
  ('campaign_potential', CASE WHEN a = 0 THEN 0 ELSE round_even(((n - a) * (asp / a) * rate)::DECIMAL(38, 10), 2)::DOUBLE END)) v(metric, value)
