, ics AS (SELECT client_id, count(*) AS n FROM acc WHERE p_ics GROUP BY client_id),
g AS (SELECT client_id, date_trunc('month', date_closed)::DATE AS month, count(*)::BIGINT AS closures
  FROM acc WHERE p_closed AND date_closed IS NOT NULL GROUP BY ALL),
s AS (SELECT g.*, (ics.n - coalesce(sum(closures) OVER (PARTITION BY g.client_id ORDER BY month
  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0))::BIGINT AS portfolio_size FROM g JOIN ics USING (client_id))
SELECT client_id, month, closures, portfolio_size,
  CASE WHEN portfolio_size = 0 THEN 0 ELSE round_even(100.0 * closures / portfolio_size, 2) END AS closure_rate FROM s
