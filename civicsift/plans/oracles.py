"""SQL (DuckDB dialect) for queries whose result plain SQL can state.

Each constant computes the same rows as the job of the same name, over the
project tables registered as views under their table names.  Tests run both
and compare.
"""

REGISTRY_TARGETS = """
SELECT row_num, coalesce(prefecture, '') AS prefecture, coalesce(city, '') AS city,
       coalesce(folder_id, '') AS folder_id
FROM sheet_rows WHERE coalesce(status, '') = '全部あり'
"""

MARK_EXEMPT = """
SELECT t.row_num, coalesce(t.prefecture, '') AS prefecture, coalesce(t.city, '') AS city,
       EXISTS (SELECT 1 FROM exemptions e
               WHERE e.prefecture = coalesce(t.prefecture, '') AND e.city = coalesce(t.city, '')) AS exempt
FROM sheet_rows t WHERE coalesce(t.status, '') = '全部あり'
"""

REGISTRY_FOLDER_CHECK = """
SELECT s.row_num, s.prefecture, s.city, s.folder_id,
       CASE WHEN coalesce(s.folder_id, '') = '' THEN 'no_id'
            WHEN d.id IS NULL THEN 'missing'
            WHEN d.mime_type <> 'application/vnd.google-apps.folder' THEN 'not_folder'
            WHEN d.trashed THEN 'trashed' ELSE 'ok' END AS status,
       d.name AS folder_name
FROM sheet_rows s LEFT JOIN drive_items d ON d.id = s.folder_id
WHERE coalesce(s.status, '') = '全部あり'
"""

DELETION_PLAN = """
SELECT s.row_num, coalesce(s.prefecture, '') AS group_pref, coalesce(s.city, '') AS group_city,
       d.id, d.name,
       CASE WHEN d.mime_type = 'application/vnd.google-apps.folder' THEN 'folder'
            WHEN d.mime_type = 'application/vnd.google-apps.shortcut' THEN 'shortcut'
            ELSE 'file' END AS kind
FROM sheet_rows s JOIN drive_items d ON d.parent_id = coalesce(s.folder_id, '')
WHERE coalesce(s.status, '') = '全部あり' AND NOT d.trashed AND strpos(d.name, '削除希望') > 0
"""

FOLDER_USAGE = """
WITH u AS (
  SELECT s.row_num, coalesce(s.prefecture, '') AS prefecture, coalesce(s.city, '') AS city,
         coalesce(sum(coalesce(d.size, 0)), 0)::BIGINT AS bytes, count(d.id)::BIGINT AS files
  FROM sheet_rows s LEFT JOIN drive_items d
    ON d.parent_id = coalesce(s.folder_id, '') AND NOT d.trashed
   AND d.mime_type <> 'application/vnd.google-apps.folder'
  WHERE coalesce(s.status, '') = '全部あり'
  GROUP BY ALL
)
SELECT *,
  CASE WHEN bytes = 0 THEN '0 B'
       WHEN bytes < 1024 THEN printf('%.2f B', bytes::DOUBLE)
       WHEN bytes < 1048576 THEN printf('%.2f KB', bytes / 1024.0)
       WHEN bytes < 1073741824 THEN printf('%.2f MB', bytes / 1048576.0)
       WHEN bytes < 1099511627776 THEN printf('%.2f GB', bytes / 1073741824.0)
       ELSE printf('%.2f TB', bytes / 1099511627776.0) END AS size_text
FROM u
"""

GEOCODER_DISAGREEMENT = """
WITH best AS (
  SELECT provider, full_address, arg_min(lat, candidate_rank) AS lat,
         arg_min(long, candidate_rank) AS long
  FROM (SELECT DISTINCT * FROM geocodes) GROUP BY provider, full_address
), pairs AS (
  SELECT p.full_address, p.lat AS primary_lat, p.long AS primary_long,
         s.lat AS secondary_lat, s.long AS secondary_long
  FROM best p JOIN best s ON p.full_address = s.full_address
  WHERE p.provider = 'primary' AND s.provider = 'secondary'
)
SELECT full_address, primary_lat, primary_long, secondary_lat, secondary_long,
       2 * 6371000 * atan2(sqrt(a), sqrt(1 - a)) AS distance_m,
       2 * 6371000 * atan2(sqrt(a), sqrt(1 - a)) >= 200 AS suspicious
FROM (SELECT *, pow(sin(radians(secondary_lat - primary_lat) / 2), 2)
        + cos(radians(primary_lat)) * cos(radians(secondary_lat))
        * pow(sin(radians(secondary_long - primary_long) / 2), 2) AS a FROM pairs)
"""

REGISTRY_DUPLICATES = """
WITH k AS (
  SELECT row_num,
         regexp_replace(coalesce(prefecture, ''), '^[\\s\u3000]+|[\\s\u3000]+$', '', 'g') AS prefecture,
         regexp_replace(coalesce(city, ''), '^[\\s\u3000]+|[\\s\u3000]+$', '', 'g') AS city
  FROM sheet_rows
)
SELECT prefecture, city, count(*)::BIGINT AS n_rows, list_sort(list(row_num)) AS row_nums
FROM k WHERE prefecture <> '' AND city <> ''
GROUP BY prefecture, city HAVING count(*) > 1
"""

ORPHAN_BODIES = """
SELECT b.file_id,
       CASE WHEN d.id IS NULL THEN 'missing' WHEN d.trashed THEN 'trashed'
            ELSE 'not_file' END AS reason,
       octet_length(b.content)::BIGINT AS n_bytes
FROM csv_bodies b LEFT JOIN drive_items d ON d.id = b.file_id
WHERE d.id IS NULL OR d.trashed
   OR d.mime_type IN ('application/vnd.google-apps.folder', 'application/vnd.google-apps.shortcut')
"""

# Each target's files classified as base, append or stand-in candidate; the
# input list of discover_inputs and the plans derived from it start here.
_CLASSIFIED_FILES = """
WITH t AS (
  SELECT row_num, coalesce(prefecture, '') AS p, coalesce(city, '') AS c,
         coalesce(folder_id, '') AS f
  FROM sheet_rows WHERE coalesce(status, '') = '全部あり'
), files AS (
  SELECT t.row_num, t.p, t.c, d.id, d.name, d.modified_at
  FROM t JOIN drive_items d ON d.parent_id = t.f
  WHERE NOT d.trashed
    AND d.mime_type NOT IN ('application/vnd.google-apps.folder',
                            'application/vnd.google-apps.shortcut')
), cls AS (
  SELECT *, name = c || '_normalized.csv' AS is_base,
         starts_with(name, c || '_normalized_') AND ends_with(name, 'append.csv')
           AND length(name) >= length(c || '_normalized_') + length('append.csv') AS is_append,
         CASE WHEN name = c || '_normarized.csv' THEN 1
              WHEN name = c || '_nomalized.csv' THEN 2
              WHEN ends_with(name, c || '_normalized.csv')
                   AND length(name) > length(c || '_normalized.csv') THEN 3 END AS prio
  FROM files
), groups AS (
  SELECT row_num, bool_or(is_base) AS has_base FROM cls GROUP BY row_num
), stand AS (
  SELECT row_num, id AS stand_id FROM (
    SELECT row_num, id, row_number() OVER (PARTITION BY row_num ORDER BY prio, name, id) AS k
    FROM cls WHERE prio IS NOT NULL) WHERE k = 1
), inputs AS (
  SELECT c.row_num, c.p AS group_pref, c.c AS group_city, c.id AS file_id, c.name,
         c.modified_at, c.is_append,
         (NOT c.is_base AND NOT c.is_append) AS is_stand_in
  FROM cls c JOIN groups g USING (row_num) LEFT JOIN stand s USING (row_num)
  WHERE c.is_base OR c.is_append OR (NOT g.has_base AND c.id = s.stand_id)
)
"""

DISCOVER_INPUTS = _CLASSIFIED_FILES + """
SELECT row_num, group_pref, group_city, file_id, name,
       (CASE WHEN is_append
             THEN row_number() OVER (PARTITION BY row_num, is_append ORDER BY name, file_id)
             ELSE 0 END)::INTEGER AS file_rank,
       is_stand_in
FROM inputs
"""

RENAME_PLAN = _CLASSIFIED_FILES + """
SELECT row_num, group_pref, group_city, file_id, name AS old_name,
       group_city || '_normalized.csv' AS new_name
FROM inputs WHERE is_stand_in
"""

# Default cutoff of modified_since: 2025-07-01 00:00 in Japan time.
MODIFIED_SINCE = _CLASSIFIED_FILES + """
SELECT row_num, file_id, modified_at,
       coalesce(modified_at < TIMESTAMPTZ '2025-06-30 15:00:00+00', false) AS skipped
FROM inputs
"""

# Default cutoff of changed_groups: 2025-07-01 00:00 UTC.
CHANGED_GROUPS = _CLASSIFIED_FILES + """
SELECT row_num, group_pref, group_city,
       count_if(modified_at IS NULL OR modified_at >= TIMESTAMPTZ '2025-07-01 00:00:00+00')::BIGINT
         AS n_changed,
       count(*)::BIGINT AS n_inputs, max(modified_at) AS last_modified
FROM inputs GROUP BY row_num, group_pref, group_city
HAVING count_if(modified_at IS NULL OR modified_at >= TIMESTAMPTZ '2025-07-01 00:00:00+00') > 0
"""

REGISTRY_KEYS = """
SELECT * FROM (
  SELECT row_num,
         regexp_replace(coalesce(prefecture, ''), '^[\\s\u3000\u00a0]+|[\\s\u3000\u00a0]+$', '', 'g')
           AS prefecture,
         regexp_replace(coalesce(city, ''), '^[\\s\u3000\u00a0]+|[\\s\u3000\u00a0]+$', '', 'g')
           AS city
  FROM sheet_rows
) WHERE prefecture <> '' AND city <> ''
"""

USAGE_TOTAL = """
WITH u AS (""" + FOLDER_USAGE + """), s AS (
  SELECT count(*)::BIGINT AS targets, coalesce(sum(bytes), 0)::BIGINT AS bytes,
         coalesce(sum(files), 0)::BIGINT AS files FROM u
)
SELECT *,
  CASE WHEN bytes = 0 THEN '0 B'
       WHEN bytes < 1024 THEN printf('%.2f B', bytes::DOUBLE)
       WHEN bytes < 1048576 THEN printf('%.2f KB', bytes / 1024.0)
       WHEN bytes < 1073741824 THEN printf('%.2f MB', bytes / 1048576.0)
       WHEN bytes < 1099511627776 THEN printf('%.2f GB', bytes / 1073741824.0)
       ELSE printf('%.2f TB', bytes / 1099511627776.0) END AS size_text
FROM s
"""

TOP_FOLDERS = """
SELECT row_number() OVER (ORDER BY bytes DESC, row_num)::INTEGER AS rank,
       row_num, prefecture, city, bytes, files, size_text
FROM (""" + FOLDER_USAGE + """)
ORDER BY bytes DESC, row_num LIMIT 10
"""

CATALOG_CHILDREN = """
SELECT d.parent_id, d.id, d.name,
       CASE WHEN d.mime_type = 'application/vnd.google-apps.folder' THEN 'folder'
            WHEN d.mime_type = 'application/vnd.google-apps.shortcut' THEN 'shortcut'
            ELSE 'file' END AS kind,
       d.size, d.modified_at
FROM drive_items d
WHERE NOT d.trashed
  AND d.parent_id IN (SELECT id FROM drive_items
                      WHERE mime_type = 'application/vnd.google-apps.folder')
"""

CHECK_ROOTS = """
SELECT id,
       CASE WHEN mime_type <> 'application/vnd.google-apps.folder' THEN 'not_folder'
            ELSE 'ok' END AS status,
       name, trashed
FROM drive_items WHERE parent_id IS NULL
"""

STALE_FINAL_LISTS = _CLASSIFIED_FILES + """
, fin AS (
  SELECT row_num, id AS final_id, modified_at AS final_at,
         row_number() OVER (PARTITION BY row_num ORDER BY modified_at DESC NULLS LAST, id) AS k
  FROM files WHERE name = c || '_normalized_final.csv'
), newest AS (
  SELECT row_num, max(modified_at) AS newest_input, count_if(modified_at IS NULL) AS n_null
  FROM inputs GROUP BY row_num
), j AS (
  SELECT t.row_num, t.p AS group_pref, t.c AS group_city, f.final_id, f.final_at,
         n.newest_input, coalesce(n.n_null, 0) AS n_null
  FROM t LEFT JOIN (SELECT * FROM fin WHERE k = 1) f USING (row_num)
         LEFT JOIN newest n USING (row_num)
)
SELECT row_num, group_pref, group_city, final_id,
       CASE WHEN final_id IS NULL THEN 'missing'
            WHEN final_at IS NULL THEN 'unknown_time'
            ELSE 'older' END AS reason,
       newest_input
FROM j
WHERE final_id IS NULL OR final_at IS NULL OR n_null > 0 OR newest_input > final_at
"""

FOLDER_MAP = """
WITH live AS (
  SELECT id, parent_id, name,
         regexp_replace(name, '^[\\s\u3000\u00a0]+|[\\s\u3000\u00a0]+$', '', 'g') AS s
  FROM drive_items
  WHERE NOT trashed AND mime_type = 'application/vnd.google-apps.folder'
), root AS (
  SELECT id FROM drive_items WHERE parent_id IS NULL AND name = '投票所データ' AND NOT trashed
), l1 AS (
  SELECT f.id, f.name, f.s FROM live f JOIN root r ON f.parent_id = r.id
), l2 AS (
  SELECT f.id, f.name, f.s, a.s AS s1, [{'name': a.name, 'id': a.id}] AS ord
  FROM live f JOIN l1 a ON f.parent_id = a.id
), l3 AS (
  SELECT f.id, f.name, f.s, b.s1, b.s AS s2,
         list_append(b.ord, {'name': b.name, 'id': b.id}) AS ord
  FROM live f JOIN l2 b ON f.parent_id = b.id
), cand AS (
  SELECT s1 AS prefecture, s AS city, id AS folder_id, 1 AS layout,
         list_append(ord, {'name': name, 'id': id}) AS ord
  FROM l2 WHERE s1 <> '立候補者なし' AND s <> '立候補者なし'
  UNION ALL
  SELECT s2, s, id, 2, list_append(ord, {'name': name, 'id': id})
  FROM l3 WHERE s1 = '立候補者なし'
  UNION ALL
  SELECT s1, s, id, 3, list_append(ord, {'name': name, 'id': id})
  FROM l3 WHERE s1 <> '立候補者なし' AND s2 = '立候補者なし'
)
SELECT prefecture, city, arg_max(folder_id, ord) AS folder_id,
       arg_max(layout, ord)::INTEGER AS layout
FROM cand GROUP BY prefecture, city
"""

ORACLE_SQL = {
    "registry_targets": REGISTRY_TARGETS,
    "mark_exempt": MARK_EXEMPT,
    "registry_folder_check": REGISTRY_FOLDER_CHECK,
    "deletion_plan": DELETION_PLAN,
    "folder_usage": FOLDER_USAGE,
    "geocoder_disagreement": GEOCODER_DISAGREEMENT,
    "registry_duplicates": REGISTRY_DUPLICATES,
    "orphan_bodies": ORPHAN_BODIES,
    "discover_inputs": DISCOVER_INPUTS,
    "rename_plan": RENAME_PLAN,
    "modified_since": MODIFIED_SINCE,
    "changed_groups": CHANGED_GROUPS,
    "registry_keys": REGISTRY_KEYS,
    "usage_total": USAGE_TOTAL,
    "top_folders": TOP_FOLDERS,
    "catalog_children": CATALOG_CHILDREN,
    "check_roots": CHECK_ROOTS,
    "stale_final_lists": STALE_FINAL_LISTS,
    "folder_map": FOLDER_MAP,
}
