SELECT client_id, category, count, pct FROM (
  SELECT client_id, 'Total' AS category, count(*)::BIGINT AS count, 100.0 AS pct, 0 AS o FROM acc GROUP BY client_id
  UNION ALL
  SELECT client_id, 'ICS Accounts', count_if(is_ics), CASE WHEN count(*) = 0 THEN 0 ELSE round_even(100.0 * count_if(is_ics) / count(*), 2) END, 1 FROM acc GROUP BY client_id
  UNION ALL
  SELECT client_id, 'Non-ICS Accounts', count_if(NOT is_ics), CASE WHEN count(*) = 0 THEN 0 ELSE round_even(100.0 * count_if(NOT is_ics) / count(*), 2) END, 2 FROM acc GROUP BY client_id)
