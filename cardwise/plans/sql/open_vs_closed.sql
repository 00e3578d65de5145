, g AS (SELECT client_id, count(*) AS t, count_if(is_open) AS o, count_if(is_closed) AS c FROM acc WHERE p_ics GROUP BY client_id)
SELECT client_id, metric, value FROM g, LATERAL (VALUES ('total', t::DOUBLE), ('open', o::DOUBLE), ('closed', c::DOUBLE),
  ('pct_open', round_even(100.0 * o / t, 2)), ('pct_closed', round_even(100.0 * c / t, 2))) v(metric, value)
