"""DuckDB reference SQL for the exactly specified columns of the corpus queries, using brute-force window comparison."""

_NON_WHITESPACE_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_ALPHANUMERIC_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_TEXT = "coalesce(text, '')"
_LOWERCASE_TEXT = (
    f"translate({_TEXT}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)


def _split(text_expr: str, word_pattern: str) -> str:
    return f"""docs AS MATERIALIZED (
    SELECT row_number() OVER () AS row, doc_id, text, regexp_extract_all({text_expr}, '{word_pattern}') AS words FROM documents)"""


def _windows(table: str, width: str, columns: str) -> str:
    return f"""SELECT {columns}, unnest(range(1, len(words) - {width} + 2)) AS start,
        unnest([array_to_string(words[place:place + {width} - 1], ' ') FOR place IN range(1, len(words) - {width} + 2)])
        AS run FROM {table}"""


BENCHMARK_CONTAMINATION = f"""
WITH {_split(_LOWERCASE_TEXT, _ALPHANUMERIC_WORD_PATTERN)},
items AS (
    SELECT item_id::VARCHAR AS item, regexp_extract_all({_LOWERCASE_TEXT}, '{_ALPHANUMERIC_WORD_PATTERN}') AS words,
           least(len(words), 13) AS width
    FROM benchmark WHERE width > 0),
sized AS (SELECT *, unnest((SELECT list(DISTINCT width) FROM items)) AS width FROM docs),
hits AS (
    SELECT row, item, unnest(range(start, start + width)) AS place
    FROM ({_windows("sized", "width", "row, width")})
    JOIN (SELECT DISTINCT item, run FROM ({_windows("items", "width", "item")})) USING (run)),
sums AS (SELECT row, count(DISTINCT place) AS n, list_sort(list(DISTINCT item) FILTER (item NOT NULL)) AS listed
         FROM hits GROUP BY row)
SELECT doc_id, len(words) AS n_words, coalesce(n, 0) AS n_hit, coalesce(len(listed), 0) AS n_items,
       sha256(coalesce(array_to_string(listed, ','), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM docs LEFT JOIN sums USING (row)"""

REPEATED_WORD_WINDOWS = f"""
WITH {_split(_TEXT, _NON_WHITESPACE_WORD_PATTERN)},
repeats AS (
    SELECT row, start FROM ({_windows("docs", "13", "row, doc_id")})
    QUALIFY doc_id IS DISTINCT FROM min(doc_id) OVER (PARTITION BY run)),
kept AS (
    SELECT row, count(*) AS n, string_agg(word, ' ' ORDER BY place) AS kept_text
    FROM (SELECT row, unnest(words) AS word, unnest(range(1, len(words) + 1)) AS place FROM docs)
    ANTI JOIN (SELECT row, unnest(range(start, start + 13)) AS place FROM repeats) USING (row, place)
    GROUP BY row)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n, 0) AS n_removed,
       sha256(coalesce(kept_text, '')) AS kept_sha256
FROM docs LEFT JOIN kept USING (row)"""
