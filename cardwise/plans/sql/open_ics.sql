, g AS (SELECT client_id, count_if(is_open) AS n, count_if(is_open AND is_ics) AS i FROM acc GROUP BY client_id)
SELECT client_id, category, count, pct FROM g, LATERAL (VALUES
  ('Total Open', n::BIGINT, 100.0),
  ('ICS Accounts', i::BIGINT, CASE WHEN n = 0 THEN 0 ELSE round_even(100.0 * i / n, 2) END),
  ('Non-ICS Accounts', (n - i)::BIGINT, CASE WHEN n = 0 THEN 0 ELSE round_even(100.0 * (n - i) / n, 2) END)) v(category, count, pct)
