, d AS (SELECT client_id, total_spend,
    row_number() OVER (PARTITION BY client_id ORDER BY total_spend DESC) AS r,
    count(*) OVER (PARTITION BY client_id) AS n, sum(total_spend) OVER (PARTITION BY client_id) AS s
  FROM acc WHERE p_debit),
p AS (SELECT * FROM (VALUES (10), (20), (50)) AS t(top_pct))
SELECT client_id, top_pct::INTEGER AS top_pct, greatest(1, floor(n * top_pct / 100))::BIGINT AS account_count,
  round_even(100.0 * sum(total_spend) FILTER (WHERE r <= greatest(1, floor(n * top_pct / 100))) / max(s), 2)::DOUBLE AS spend_share
FROM d, p WHERE s <> 0 GROUP BY client_id, top_pct, n
