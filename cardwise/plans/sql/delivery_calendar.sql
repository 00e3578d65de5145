, files AS (SELECT client_id, kind, month, false AS unread FROM catalog
  UNION ALL SELECT CASE WHEN regexp_matches(substr(file_name, 1, 4), '^[0-9]{4}$') THEN substr(file_name, 1, 4) END,
    CASE WHEN lower(file_name) LIKE '%odd%' THEN 'dump' WHEN lower(file_name) LIKE '%ref%' OR lower(file_name) LIKE '%ics\_detailed%' ESCAPE '\' THEN 'ref'
      WHEN lower(file_name) LIKE '%direct mail%' OR lower(file_name) LIKE '%directmail%' OR lower(file_name) LIKE '%new accounts%' THEN 'dm' ELSE 'other' END,
    nullif(regexp_extract(file_name, '([0-9]{4}\.[0-9]{2})', 1), ''), true FROM raw_files),
who AS (SELECT client_id FROM institutions UNION SELECT client_id FROM files),
grid AS (SELECT client_id, i, strftime(DATE '2025-03-01' + to_months(i::INTEGER), '%Y.%m') AS month FROM who, range(12) r(i) WHERE client_id IS NOT NULL),
seen AS (SELECT g.client_id, g.i, g.month, count_if(f.kind = 'dump' AND NOT f.unread) AS dump_files, count_if(f.kind = 'ref' AND NOT f.unread) AS ref_files,
    count_if(f.kind = 'dm' AND NOT f.unread) AS dm_files, count_if(f.unread) AS unread_files, coalesce(list(DISTINCT f.kind) FILTER (WHERE f.kind IS NOT NULL), []) AS kinds
  FROM grid g LEFT JOIN files f ON f.client_id = g.client_id AND f.month = g.month AND f.kind <> 'other' GROUP BY ALL)
SELECT client_id, month, coalesce(dump_files, 0)::BIGINT AS dump_files, coalesce(ref_files, 0)::BIGINT AS ref_files, coalesce(dm_files, 0)::BIGINT AS dm_files,
  coalesce(unread_files, 0)::BIGINT AS unread_files, EXISTS (SELECT 1 FROM merge_history h WHERE h.client_id = s.client_id AND h.month = s.month) AS merged,
  list_filter(['dm', 'dump', 'ref'], lambda k: NOT list_contains(kinds, k)) AS missing,
  (i - coalesce((SELECT max(o.i) FROM seen o WHERE o.client_id = s.client_id AND o.i <= s.i AND len(o.kinds) > 0), -1))::INTEGER AS silent_months
FROM seen s
