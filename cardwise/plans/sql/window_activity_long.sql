SELECT c.file_id, c.line_no, c.client_id, w.m AS month, coalesce(x.sw, 0)::BIGINT AS swipes, coalesce(x.sp, 0)::DECIMAL(18, 2) AS spend
FROM clean c JOIN fwin w USING (file_id)
LEFT JOIN act x ON x.file_id = c.file_id AND x.line_no = c.line_no AND x.m = w.m
