"""DuckDB equivalents of the corpus jobs that can be expressed in SQL. They favour simplicity over speed."""

import string

_LOWERCASE_TEXT = f"translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
_TERMS = rf"regexp_extract_all({_LOWERCASE_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
_WORDS = rf"regexp_extract_all({_LOWERCASE_TEXT}, '[^\x20\x09-\x0D]+')"
_NUMBERED_CTE = (
    "numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS row_no FROM documents)"
)


def _ngrams_sql(table: str, length: str, partition_by: str = "row_no") -> str:
    """Build a subquery that expands ``words`` into one n-gram (``run``) of up to ``length`` words per ``start``."""
    return f"""(
    SELECT * EXCLUDE (word),
           string_agg(word, ' ') OVER (
               PARTITION BY {partition_by} ORDER BY start ROWS BETWEEN CURRENT ROW AND {length} - 1 FOLLOWING
           ) AS run
    FROM (
        SELECT * EXCLUDE (words), len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS start
        FROM {table}
    )
)"""


BENCHMARK_OVERLAP = f"""WITH {_NUMBERED_CTE},
docs AS (SELECT row_no, doc_id, {_TERMS} AS words FROM numbered),
items AS (SELECT row_number() OVER () AS row_no, item_id, {_TERMS} AS words FROM benchmark),
windows AS (
    SELECT item_id, least(n_words, 10) AS size, run FROM {_ngrams_sql("items", "10")} WHERE start + size <= n_words + 1
), passages AS (
    SELECT row_no, start, size, run FROM {_ngrams_sql("docs, (SELECT DISTINCT size FROM windows)", "size", "row_no, size")}
), hits AS (
    SELECT row_no, item_id::VARCHAR AS item, unnest(range(start, start + size)) AS place
    FROM passages JOIN windows USING (size, run)
)
SELECT doc_id, n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM (SELECT row_no, doc_id, len(words) AS n_words FROM docs) LEFT JOIN hits USING (row_no)
GROUP BY row_no, doc_id, n_words
"""

BOILERPLATE_REMOVAL = rf"""WITH {_NUMBERED_CTE},
lines AS (
    SELECT *, regexp_replace(line, '^[ \t-\r]+|[ \t-\r]+$', '', 'g') AS content
    FROM (
        SELECT row_no, doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
        FROM (SELECT *, coalesce(string_split(text, chr(10)), [NULL]) AS parts FROM numbered)
    )
), judged AS (
    SELECT *, coalesce(content <> '', false) AND count(DISTINCT [source]) OVER same >= 10
              AND doc_id IS DISTINCT FROM min(doc_id) OVER same AS removed
    FROM lines WINDOW same AS (PARTITION BY content)
)
SELECT doc_id,
       CASE WHEN bool_and(removed) THEN '' ELSE string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT removed) END
           AS text,
       count(*) FILTER (removed) AS n_removed
FROM judged GROUP BY row_no, doc_id
"""

NEAR_DUPLICATES = f"""WITH RECURSIVE {_NUMBERED_CTE},
docs AS (SELECT row_no, {_WORDS} AS words FROM numbered),
members AS MATERIALIZED (
    SELECT row_no, run AS shingle, count(*) OVER (PARTITION BY row_no) AS size
    FROM {_ngrams_sql("docs", "5")} WHERE start <= greatest(n_words - 4, 1) GROUP BY row_no, run
), sets AS (
    SELECT row_no, doc_id, count(shingle) AS n_shingles FROM numbered LEFT JOIN members USING (row_no) GROUP BY ALL
), links AS MATERIALIZED (
    SELECT a.row_no AS origin, b.row_no AS target FROM members a JOIN members b USING (shingle)
    GROUP BY origin, target, a.size, b.size HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
), reach AS (
    SELECT row_no, doc_id AS reached FROM sets UNION SELECT target, reached FROM reach JOIN links ON row_no = origin
)
SELECT doc_id, n_shingles, component_id, doc_id IS NOT DISTINCT FROM component_id AS kept
FROM sets JOIN (SELECT row_no, min(reached) AS component_id FROM reach GROUP BY row_no) USING (row_no)
"""
