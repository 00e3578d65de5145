, ev AS (
  SELECT client_id, date_trunc('month', coalesce(data_start_date, window_start))::DATE AS cut,
    date_trunc('month', date_opened)::DATE AS month, 1 AS o, 0 AS c FROM acc WHERE p_ics AND date_opened IS NOT NULL
  UNION ALL
  SELECT client_id, date_trunc('month', coalesce(data_start_date, window_start))::DATE,
    date_trunc('month', date_closed)::DATE, 0, 1 FROM acc WHERE p_ics AND date_closed IS NOT NULL),
g AS (SELECT client_id, month, sum(o)::BIGINT AS opens, sum(c)::BIGINT AS closes, max(cut) AS cut FROM ev GROUP BY ALL)
SELECT client_id, month, opens, closes, opens - closes AS net,
  CASE WHEN cut IS NULL OR month >= cut THEN sum(CASE WHEN cut IS NULL OR month >= cut THEN opens - closes ELSE 0 END)
    OVER (PARTITION BY client_id ORDER BY month) END::BIGINT AS cumulative
FROM g
