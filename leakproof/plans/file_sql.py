"""Plain SQL statements of the file checks, for DuckDB over the same tables.

Stored hashes are recomputed in SQL from the file bytes, and each status is
a separate ``SELECT``, so the statements share no structure with the Spark
plans that the tests compare them with.
"""

_DIGESTS = """
d AS (SELECT path, octet_length(content)::BIGINT AS n_bytes, sha256(content) AS sha256
      FROM artifact_files)"""

FILE_DIGESTS_SQL = f"WITH {_DIGESTS} SELECT path, n_bytes, sha256 FROM d"

_BAD_PATH = r"""(path = '' OR contains(path, chr(0)) OR contains(path, '\') OR contains(path, ':')
   OR starts_with(path, '/') OR list_contains(string_split(path, '/'), '')
   OR list_contains(string_split(path, '/'), '.') OR list_contains(string_split(path, '/'), '..'))"""

MANIFEST_VERIFY_SQL = f"""
WITH {_DIGESTS},
ids AS (SELECT DISTINCT manifest_id FROM file_manifest),
rows AS (
  SELECT m.manifest_id, m.path, 'missing' AS status, m.sha256 AS e, NULL AS a
  FROM file_manifest m WHERE m.path NOT IN (SELECT path FROM d)
  UNION ALL
  SELECT m.manifest_id, m.path, 'changed', m.sha256, d.sha256
  FROM file_manifest m JOIN d ON d.path = m.path WHERE d.sha256 <> m.sha256
  UNION ALL
  SELECT manifest_id, path, 'bad_path', sha256, NULL FROM file_manifest WHERE {_BAD_PATH}
  UNION ALL
  SELECT manifest_id, path, 'bad_hash', sha256, NULL FROM file_manifest
  WHERE NOT regexp_full_match(sha256, '[0-9a-f]{{64}}')
  UNION ALL
  SELECT manifest_id, path, 'duplicate', sha256, NULL FROM file_manifest
  QUALIFY count(*) OVER (PARTITION BY manifest_id, path) > 1
  UNION ALL
  SELECT split_part(d.path, '/', 1), d.path, 'unlisted', NULL, d.sha256 FROM d
  WHERE split_part(d.path, '/', 1) IN (SELECT manifest_id FROM ids)
    AND NOT EXISTS (SELECT 1 FROM file_manifest m
                    WHERE m.manifest_id = split_part(d.path, '/', 1) AND m.path = d.path)
)
SELECT DISTINCT r.manifest_id, r.path, r.status, r.e AS expected_sha256,
       CASE WHEN r.status <> 'missing' THEN d.sha256 END AS actual_sha256
FROM rows r LEFT JOIN d ON d.path = r.path
"""

MANIFEST_LINEAGE_SQL = f"""
WITH {_DIGESTS},
l AS (
  SELECT *, count(*) OVER (PARTITION BY target_path) AS nt,
            count(*) OVER (PARTITION BY core_path) AS nc
  FROM lineage_manifest
),
j AS (
  SELECT l.*, t.sha256 AS st, c.sha256 AS sc FROM l
  LEFT JOIN d t ON t.path = l.target_path LEFT JOIN d c ON c.path = l.core_path
)
SELECT DISTINCT target_path, core_path, problem FROM (
  SELECT target_path, core_path, unnest([
    CASE WHEN nt > 1 THEN 'duplicate_target' END,
    CASE WHEN nc > 1 THEN 'duplicate_core' END,
    CASE WHEN st IS NULL THEN 'missing_target' END,
    CASE WHEN sc IS NULL THEN 'missing_core' END,
    CASE WHEN st IS NOT NULL AND st <> target_sha256 THEN 'target_changed' END,
    CASE WHEN sc IS NOT NULL AND sc <> core_sha256 THEN 'core_changed' END,
    CASE WHEN relationship NOT IN ('exact_copy', 'adapted') THEN 'bad_relationship' END,
    CASE WHEN relationship = 'exact_copy' AND target_sha256 <> core_sha256 THEN 'not_identical' END,
    CASE WHEN relationship = 'adapted' AND target_sha256 = core_sha256 THEN 'not_adapted' END
  ]) AS problem FROM j
) WHERE problem IS NOT NULL
"""
