"""DuckDB equivalents of the corpus queries that can be fully expressed in SQL."""

_LOWERCASE_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

LINE_DEDUP_SQL = rf"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
line AS (SELECT doc_id, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS text FROM split),
keyed AS (SELECT *, regexp_replace({_LOWERCASE_TEXT_SQL}, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS key FROM line),
repeated AS (
    SELECT key, max(doc_id) AS keeper FROM keyed WHERE length(key) >= 40 GROUP BY key HAVING count(DISTINCT doc_id) >= 5
),
judged AS (SELECT *, coalesce(doc_id <> keeper, false) AS dropped FROM keyed LEFT JOIN repeated USING (key))
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(text, chr(10) ORDER BY line_no) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""

_WORDS_SQL = (
    rf"regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

DECONTAMINATION_SQL = f"""
WITH doc AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
item AS (SELECT item_id, {_WORDS_SQL} AS words, least(len(words), 10) AS width FROM benchmark),
item_window AS (
    SELECT item_id, width, unnest([array_to_string(words[i + 1 : i + width], ' ')
        FOR i IN range(len(words) - width + 1)]) AS passage
    FROM item WHERE width > 0
),
doc_window AS (
    SELECT doc_id, unnest(range(len(words) - width + 1)) AS start,
        unnest([array_to_string(words[i + 1 : i + width], ' ') FOR i IN range(len(words) - width + 1)]) AS passage
    FROM (SELECT *, unnest((SELECT list(DISTINCT width) FROM item_window)) AS width FROM doc)
),
hit AS (
    SELECT doc_id, item_id, unnest(range(start, start + width)) AS word FROM doc_window JOIN item_window USING (passage)
),
found AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
        array_to_string(list_sort(list(DISTINCT item_id::VARCHAR)), ',') AS items
    FROM hit GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, found.n_hit IS NOT NULL AS contaminated
FROM doc LEFT JOIN found USING (doc_id)
"""
