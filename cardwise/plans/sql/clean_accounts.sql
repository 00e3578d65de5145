SELECT c.file_id, c.line_no, c.client_id, c.acct_number, c.is_ics, c.stat_code, c.has_debit, c.is_business,
  c.branch, c.source, c.prod_code, c.date_opened, c.date_closed, c.curr_bal, c.avg_bal,
  coalesce(t.sw, 0)::BIGINT AS total_swipes, coalesce(t.sp, 0)::DECIMAL(18, 2) AS total_spend,
  coalesce(t.sw, 0) > 0 AS active
FROM clean c LEFT JOIN ftot t USING (file_id, line_no)
