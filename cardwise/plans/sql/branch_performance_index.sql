, b AS (SELECT client_id, branch, count(*) AS n, count_if(active) AS act, sum(total_swipes) AS sw, sum(total_spend) AS sp, sum(curr_bal) AS bal
  FROM acc WHERE p_debit GROUP BY ALL),
o AS (SELECT client_id, sum(n) AS an, sum(act) AS aact, sum(sw) AS asw, sum(sp) AS asp, sum(bal) AS abal FROM b GROUP BY client_id),
i AS (SELECT b.client_id, b.branch, b.n::BIGINT AS accounts,
    CASE WHEN aact = 0 THEN 100.0 ELSE round_even((100.0 * act * an / (n * aact))::DECIMAL(38, 10), 1)::DOUBLE END AS activation_index,
    CASE WHEN asw = 0 THEN 100.0 ELSE round_even((100.0 * sw * an / (n * asw))::DECIMAL(38, 10), 1)::DOUBLE END AS swipe_index,
    CASE WHEN asp = 0 THEN 100.0 ELSE round_even((100.0 * sp::DOUBLE * an / (n * asp::DOUBLE))::DECIMAL(38, 10), 1)::DOUBLE END AS spend_index,
    CASE WHEN abal = 0 THEN 100.0 ELSE round_even((100.0 * bal::DOUBLE * an / (n * abal::DOUBLE))::DECIMAL(38, 10), 1)::DOUBLE END AS balance_index
  FROM b JOIN o USING (client_id))
SELECT *, round_even(((activation_index + swipe_index + spend_index + balance_index)::DECIMAL(38, 10) / 4), 1)::DOUBLE AS composite_score FROM i
