"""DuckDB reference queries that tests use to verify the output of some corpus jobs."""

DOCUMENTS_WITHOUT_BOILERPLATE = """
WITH split AS (SELECT doc_id, source, string_split(text, chr(10)) AS lines FROM documents),
lines AS (SELECT doc_id, source, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM split),
contents AS (SELECT *, trim(line, ' ' || chr(9) || chr(13)) AS content FROM lines),
shared AS (SELECT content FROM contents WHERE content <> '' GROUP BY content HAVING count(DISTINCT source) >= 10),
cleaned AS (
    SELECT doc_id,
           coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (shared.content IS NULL), '') AS kept,
           count(shared.content) AS n_removed
    FROM contents LEFT JOIN shared ON contents.content = shared.content
    GROUP BY doc_id)
SELECT doc_id, kept AS text, length(kept) AS n_chars, coalesce(n_removed, 0) AS n_removed
FROM documents LEFT JOIN cleaned USING (doc_id)
"""

NEAREST_EMBEDDINGS = """
WITH codes AS (
    SELECT vec_id, [coalesce(x > 0 AND NOT isnan(x), false) FOR x IN embedding] AS bits
    FROM embeddings WHERE len(embedding) > 0),
pairs AS (
    SELECT q.vec_id AS query_id, r.vec_id AS neighbour_id,
           len([1 FOR b IN list_zip(q.bits, r.bits) IF coalesce(b[1], false) <> coalesce(b[2], false)]) AS distance
    FROM codes q, codes r WHERE q.vec_id % 50 = 0)
SELECT query_id, CAST(row_number() OVER (PARTITION BY query_id ORDER BY distance, neighbour_id) AS INTEGER) AS rank,
       neighbour_id, distance
FROM pairs QUALIFY rank <= 10
"""

NEAR_DUPLICATE_CLASSES = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS w
    FROM documents),
shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(w[i:i + 4], ' ') FOR i IN range(1, greatest(len(w) - 3, 2))]) AS shingle
    FROM words WHERE len(w) > 0),
sizes AS (SELECT doc_id, count(*) AS n FROM shingles GROUP BY doc_id),
common AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n
    FROM shingles x JOIN shingles y ON x.shingle = y.shingle AND x.doc_id <> y.doc_id GROUP BY ALL),
links AS MATERIALIZED (
    SELECT a, b FROM common JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * common.n >= 80 * (x.n + y.n - common.n)),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, b FROM reached JOIN links ON other = a)
SELECT doc_id, coalesce(n, 0) AS n_shingles, min(other) AS component_id
FROM reached LEFT JOIN sizes USING (doc_id) GROUP BY ALL
"""
