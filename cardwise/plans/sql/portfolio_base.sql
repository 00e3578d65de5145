-- Shared definitions: delivery catalogue, current dumps, cleaned accounts, parameters,
-- reporting windows and the prepared account population (acc). Other statements append
-- one final SELECT to this WITH list.
WITH
cat0 AS (
  SELECT file_id,
    CASE WHEN regexp_matches(substr(file_name, 1, 4), '^[0-9]{4}$') THEN substr(file_name, 1, 4) END AS client_id,
    CASE
      WHEN contains(lower(file_name), 'odd') THEN 'dump'
      WHEN contains(lower(file_name), 'referral') OR contains(lower(file_name), 'ref')
        OR contains(lower(file_name), 'ics_detailed') THEN 'ref'
      WHEN contains(lower(file_name), 'direct mail') OR contains(lower(file_name), 'directmail')
        OR contains(lower(file_name), 'new accounts') THEN 'dm'
      ELSE 'other' END AS kind,
    nullif(regexp_extract(file_name, '([0-9]{4}\.[0-9]{2})', 1), '') AS month,
    modified_at
  FROM deliveries
),
catalog AS (
  SELECT file_id, client_id, kind, month,
    (row_number() OVER (PARTITION BY client_id, kind, month ORDER BY modified_at DESC, file_id DESC) = 1
      AND kind <> 'other' AND client_id IS NOT NULL) AS is_latest
  FROM cat0
),
cur AS (
  SELECT file_id, client_id FROM (
    SELECT file_id, client_id, month, is_latest, max(month) OVER (PARTITION BY client_id) AS newest
    FROM catalog WHERE kind = 'dump' AND client_id IS NOT NULL)
  WHERE month = newest OR (newest IS NULL AND is_latest)
),
drows AS (
  SELECT * FROM dump_rows WHERE file_id IN (SELECT file_id FROM cur)
  QUALIFY row_number() OVER (PARTITION BY file_id, line_no) = 1
),
labels AS (
  SELECT client_id, regexp_replace(field, '^\s+|\s+$', '', 'g') AS field,
    regexp_replace(code, '^\s+|\s+$', '', 'g') AS code, label
  FROM code_labels
  QUALIFY row_number() OVER (PARTITION BY client_id, field, code) = 1
),
clean0 AS (
  SELECT file_id, line_no, client_id, acct_number,
    coalesce(upper(regexp_replace(ics_account, '^\s+|\s+$', '', 'g')) IN ('YES', 'Y', 'TRUE', '1'), false) AS is_ics,
    coalesce(upper(regexp_replace(stat_code, '^\s+|\s+$', '', 'g')), '') AS stat_code,
    coalesce(upper(regexp_replace(debit, '^\s+|\s+$', '', 'g')) IN ('YES', 'Y', 'TRUE', '1'), false) AS has_debit,
    coalesce(upper(regexp_replace(business, '^\s+|\s+$', '', 'g')) IN ('YES', 'Y', 'TRUE', '1'), false) AS is_business,
    coalesce(regexp_replace(branch, '^\s+|\s+$', '', 'g'), 'Unknown') AS branch,
    CASE WHEN coalesce(regexp_replace(source, '^\s+|\s+$', '', 'g'), '') = '' THEN 'Blank'
      ELSE regexp_replace(source, '^\s+|\s+$', '', 'g') END AS source,
    CASE WHEN coalesce(regexp_replace(prod_code, '^\s+|\s+$', '', 'g'), '') IN ('', 'nan', 'NaN', 'None') THEN 'Unknown'
      ELSE regexp_replace(prod_code, '^\s+|\s+$', '', 'g') END AS prod_code,
    coalesce(try_strptime(regexp_replace(date_opened, '^\s+|\s+$', '', 'g'), '%Y-%m-%d'),
             try_strptime(regexp_replace(date_opened, '^\s+|\s+$', '', 'g'), '%m/%d/%Y'),
             try_strptime(regexp_replace(date_opened, '^\s+|\s+$', '', 'g'), '%Y-%m-%d %H:%M:%S'))::DATE AS date_opened,
    coalesce(try_strptime(regexp_replace(date_closed, '^\s+|\s+$', '', 'g'), '%Y-%m-%d'),
             try_strptime(regexp_replace(date_closed, '^\s+|\s+$', '', 'g'), '%m/%d/%Y'),
             try_strptime(regexp_replace(date_closed, '^\s+|\s+$', '', 'g'), '%Y-%m-%d %H:%M:%S'))::DATE AS date_closed,
    coalesce(try_cast(regexp_replace(curr_bal, '^\s+|\s+$', '', 'g') AS DECIMAL(18, 2)), 0)::DECIMAL(18, 2) AS curr_bal,
    coalesce(try_cast(regexp_replace(avg_bal, '^\s+|\s+$', '', 'g') AS DECIMAL(18, 2)), 0)::DECIMAL(18, 2) AS avg_bal
  FROM drows
),
clean AS (
  SELECT c.* REPLACE (coalesce(lb.label, c.branch) AS branch, coalesce(lp.label, c.prod_code) AS prod_code)
  FROM clean0 c
  LEFT JOIN labels lb ON lb.client_id = c.client_id AND lb.field = 'branch' AND lb.code = c.branch
  LEFT JOIN labels lp ON lp.client_id = c.client_id AND lp.field = 'product' AND lp.code = c.prod_code
),
act0 AS (
  SELECT * FROM dump_activity WHERE file_id IN (SELECT file_id FROM cur)
  QUALIFY row_number() OVER (PARTITION BY file_id, line_no, month) = 1
),
act AS (
  SELECT file_id, line_no,
    make_date(2000 + try_cast(substr(trim(month), 4, 2) AS INTEGER),
      list_position(['Jan', 'Feb', 'Mar', 'Apr', 'May', 'Jun', 'Jul', 'Aug', 'Sep', 'Oct', 'Nov', 'Dec'],
                    substr(trim(month), 1, 3)), 1) AS m,
    coalesce(try_cast(regexp_replace(swipes, '^\s+|\s+$', '', 'g') AS BIGINT), 0) AS sw,
    coalesce(try_cast(regexp_replace(spend, '^\s+|\s+$', '', 'g') AS DECIMAL(18, 2)), 0)::DECIMAL(18, 2) AS sp,
    swipes IS NOT NULL AS s_ok, spend IS NOT NULL AS p_ok
  FROM act0
),
fwin AS (
  SELECT file_id, m FROM act WHERE m IS NOT NULL GROUP BY file_id, m HAVING bool_or(s_ok) AND bool_or(p_ok)
),
ftot AS (
  SELECT a.file_id, a.line_no, sum(a.sw) AS sw, sum(a.sp) AS sp
  FROM act a JOIN fwin w ON a.file_id = w.file_id AND a.m = w.m GROUP BY ALL
),
params AS (
  SELECT c.client_id,
    CASE WHEN i.open_codes IS NULL OR len(i.open_codes) = 0 THEN ['O']
      ELSE list_transform(i.open_codes, lambda x: upper(regexp_replace(x, '^\s+|\s+$', '', 'g'))) END AS open_codes,
    CASE WHEN i.closed_codes IS NULL OR len(i.closed_codes) = 0 THEN ['C']
      ELSE list_transform(i.closed_codes, lambda x: upper(regexp_replace(x, '^\s+|\s+$', '', 'g'))) END AS closed_codes,
    coalesce(i.interchange_rate, 0.0182) AS interchange_rate,
    i.data_start_date::DATE AS data_start_date,
    nullif(regexp_replace(i.cohort_start, '^\s+|\s+$', '', 'g'), '') AS cohort_start
  FROM (SELECT client_id FROM institutions UNION SELECT client_id FROM catalog WHERE client_id IS NOT NULL) c
  LEFT JOIN institutions i USING (client_id)
),
cwin AS (
  SELECT DISTINCT cur.client_id, w.m FROM fwin w JOIN cur USING (file_id) JOIN params p USING (client_id)
  WHERE p.data_start_date IS NULL OR w.m >= p.data_start_date
),
cinfo AS (
  SELECT p.*, (SELECT count(*) FROM cwin WHERE cwin.client_id = p.client_id) AS n_window,
    (SELECT min(m) FROM cwin WHERE cwin.client_id = p.client_id) AS window_start
  FROM params p WHERE p.client_id IN (SELECT client_id FROM cur)
),
ctot AS (
  SELECT a.file_id, a.line_no, sum(a.sw) AS sw, sum(a.sp) AS sp
  FROM act a JOIN cur USING (file_id) JOIN cwin ON cwin.client_id = cur.client_id AND cwin.m = a.m GROUP BY ALL
),
acc0 AS (
  SELECT c.*, i.open_codes, i.closed_codes, i.interchange_rate, i.data_start_date, i.n_window, i.window_start,
    list_contains(i.open_codes, c.stat_code) AS is_open,
    list_contains(i.closed_codes, c.stat_code) AS is_closed,
    coalesce(try_strptime(i.cohort_start || '-01', '%Y-%m-%d')::DATE, i.window_start) AS cohort_from,
    coalesce(t.sw, 0) AS total_swipes, coalesce(t.sp, 0)::DECIMAL(18, 2) AS total_spend,
    coalesce(t.sw, 0) > 0 AS active,
    date_trunc('month', c.date_opened)::DATE AS open_month,
    coalesce(DATE '2026-02-01' - c.date_opened, 0) AS age_days
  FROM clean c JOIN cinfo i USING (client_id)
  LEFT JOIN ctot t USING (file_id, line_no)
  WHERE c.date_opened IS NULL OR i.data_start_date IS NULL OR c.date_opened >= i.data_start_date
),
acc AS (
  SELECT *, is_ics AS p_ics, is_ics AND is_open AS p_open, is_ics AND is_open AND has_debit AS p_debit,
    is_ics AND is_closed AS p_closed,
    is_ics AND is_open AND has_debit AND date_opened IS NOT NULL
      AND (cohort_from IS NULL OR date_opened >= cohort_from) AS p_cohort
  FROM acc0
)
