"""DuckDB SQL reference implementations of selected corpus queries, used to compute expected results in tests."""

_LOWERCASE_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

EXACT_DUPLICATES_SQL = f"""
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
  row_number() OVER (same ORDER BY doc_id DESC NULLS LAST) = 1 AS kept, sha256(lowered) AS text_sha256
FROM (SELECT doc_id, {_LOWERCASE_TEXT_SQL} AS lowered FROM documents)
WINDOW same AS (PARTITION BY lowered)
"""

LINE_DEDUP_SQL = r"""
WITH lines AS (
  SELECT doc_id, unnest(string_split(text, chr(10))) AS line,
    generate_subscripts(string_split(text, chr(10)), 1) - 1 AS number
  FROM documents
), later AS (
  SELECT doc_id, number FROM lines WHERE regexp_matches(line, '[^\x20\x09-\x0D]')
  QUALIFY row_number() OVER (PARTITION BY line ORDER BY doc_id, number) > 1
), marked AS (
  SELECT doc_id, text, string_split(text, chr(10)) AS parts, coalesce(gone, []) AS removed_lines
  FROM documents
  LEFT JOIN (SELECT doc_id, list_sort(list(number)) AS gone FROM later GROUP BY 1)
  USING (doc_id)
)
SELECT doc_id,
  CASE WHEN text IS NOT NULL THEN coalesce(array_to_string(
    list_filter(parts, lambda part, i: NOT list_contains(removed_lines, i - 1)), chr(10)), '') END AS text,
  CASE WHEN coalesce(marked.text, '') = '' THEN 0 ELSE len(parts) END AS n_lines,
  len(removed_lines) AS n_removed, removed_lines
FROM marked
"""

NEAR_DUPLICATES_SQL = rf"""
WITH RECURSIVE words AS (
  SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x20\x09-\x0D]+') AS w FROM documents
), shingles AS (
  SELECT DISTINCT doc_id,
    unnest(list_transform(range(1, greatest(len(w) - 2, 2)), lambda i: array_to_string(w[i:i + 3], ' '))) AS shingle
  FROM words WHERE len(w) > 0
), sizes AS (
  SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY 1
), shared AS (
  SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
  FROM shingles a JOIN shingles b USING (shingle) GROUP BY 1, 2
), links AS MATERIALIZED (
  SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
  WHERE 100 * common >= 85 * (a.n + b.n - common)
), reach AS (
  SELECT doc_id, doc_id AS reached FROM documents
  UNION SELECT doc_id, other FROM reach JOIN links ON reached = one
)
SELECT doc_id, n AS n_shingles, component_id, count(*) OVER (PARTITION BY component_id) AS component_size
FROM sizes JOIN (SELECT doc_id, min(reached) AS component_id FROM reach GROUP BY 1) USING (doc_id)
"""
