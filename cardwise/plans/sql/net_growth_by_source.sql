, r AS (SELECT *, date_trunc('month', coalesce(data_start_date, window_start))::DATE AS cut FROM acc WHERE p_ics),
g AS (SELECT client_id, source,
    count_if(date_opened IS NOT NULL AND (cut IS NULL OR date_trunc('month', date_opened) >= cut))::BIGINT AS opens,
    count_if(p_closed AND date_closed IS NOT NULL AND (cut IS NULL OR date_trunc('month', date_closed) >= cut))::BIGINT AS closes
  FROM r GROUP BY ALL),
f AS (SELECT *, opens - closes AS net FROM g WHERE opens > 0 OR closes > 0)
SELECT * FROM f UNION ALL SELECT client_id, 'Total', sum(opens)::BIGINT, sum(closes)::BIGINT, sum(net)::BIGINT FROM f GROUP BY client_id
