, ch AS (SELECT * FROM (VALUES ('DM'), ('REF')) t(channel)),
g AS (
  SELECT a.client_id, ch.channel, count_if(a.p_ics) AS ics,
    count_if(a.p_ics AND a.source = ch.channel) AS t,
    count_if(a.p_ics AND a.source = ch.channel AND a.is_open) AS o,
    count_if(a.p_ics AND a.source = ch.channel AND a.is_open AND a.has_debit) AS od,
    coalesce(sum(a.curr_bal) FILTER (WHERE a.p_ics AND a.source = ch.channel AND a.is_open), 0) AS bal,
    coalesce(sum(a.total_swipes) FILTER (WHERE a.p_ics AND a.source = ch.channel AND a.is_open), 0) AS sw,
    coalesce(sum(a.total_spend) FILTER (WHERE a.p_ics AND a.source = ch.channel AND a.is_open), 0) AS sp
  FROM acc a, ch GROUP BY ALL)
SELECT client_id, channel, metric, value FROM g, LATERAL (VALUES
  ('total', t::DOUBLE),
  ('pct_of_ics', CASE WHEN ics = 0 THEN 0 ELSE round_even(100.0 * t / ics, 2) END),
  ('open', o::DOUBLE), ('closed', (t - o)::DOUBLE),
  ('open_pct', CASE WHEN t = 0 THEN 0 ELSE round_even(100.0 * o / t, 2) END),
  ('open_with_debit', od::DOUBLE),
  ('debit_pct_of_open', CASE WHEN o = 0 THEN 0 ELSE round_even(100.0 * od / o, 2) END),
  ('avg_balance', CASE WHEN o = 0 THEN 0 ELSE round_even((bal / o)::DECIMAL(38, 10), 2)::DOUBLE END),
  ('avg_swipes', CASE WHEN o = 0 THEN 0 ELSE round_even((sw / o)::DECIMAL(38, 10), 2)::DOUBLE END),
  ('avg_spend', CASE WHEN o = 0 THEN 0 ELSE round_even((sp / o)::DECIMAL(38, 10), 2)::DOUBLE END)) v(metric, value)
