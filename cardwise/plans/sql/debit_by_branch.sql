, g AS (SELECT client_id, branch, count_if(NOT has_debit)::BIGINT AS no_debit, count_if(has_debit)::BIGINT AS with_debit
  FROM acc WHERE p_open GROUP BY ALL),
t AS (SELECT * FROM g UNION ALL SELECT client_id, 'Total', sum(no_debit)::BIGINT, sum(with_debit)::BIGINT FROM g GROUP BY client_id)
SELECT client_id, branch, no_debit, with_debit, (no_debit + with_debit)::BIGINT AS total,
  CASE WHEN no_debit + with_debit = 0 THEN 0 ELSE round_even(100.0 * with_debit / (no_debit + with_debit), 2) END AS pct_debit FROM t
