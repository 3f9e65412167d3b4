"""Brute-force DuckDB SQL reference implementations of the text queries. Ids must be unique."""

import string

from wickline.llm import quality


def _literal(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


_WORD = r"'[^\x20\x09-\x0D]+'"
_SPACES = r"'[\x20\x09-\x0D]*'"
_WHITE_SPACE = "' ' || chr(9) || chr(11) || chr(12) || chr(13)"
_LOWER = f"translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
_LINES = f"""
    SELECT doc_id, number, line, trim(line, {_WHITE_SPACE}) AS bare
    FROM (
        SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS number
        FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents)
    )
"""

ARCHIVED_PAGES = """
WITH hashed AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
           unhex(sha1(coalesce(html, '')))::BIT::VARCHAR AS bits,
           min(page_id) OVER (PARTITION BY coalesce(html, '')) AS original
    FROM pages
)
SELECT page_id, payload_bytes,
       array_to_string([
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || bits[5 * i + 1 : 5 * i + 5])::INT + 1]
           FOR i IN range(32)
       ], '') AS payload_digest,
       if(page_id = original, 'response', 'revisit') AS record_type,
       nullif(original, page_id) AS refers_to
FROM hashed
"""

QUALITY_VERDICTS = f"""
WITH measured_lines AS (
    SELECT *, length(bare) AS chars,
           len(regexp_extract_all(bare, {_literal(quality.MENU_SEPARATOR)})) AS separators,
           len(regexp_extract_all(bare, {_literal(quality.SYMBOL)})) AS symbols
    FROM ({_LINES})
),
judged_lines AS (
    SELECT *, chars > 0 AND (
        (separators >= 2 AND chars <= 25 * (separators + 1))
        OR lower(trim(bare, '.!…')) IN ({", ".join(map(_literal, quality.MENU_CAPTIONS))})
        OR (chars <= 200 AND regexp_matches(lower(bare), '{"|".join(quality.BOILERPLATE_PHRASES)}'))
        OR 10 * symbols > chars
        OR NOT (regexp_matches(bare, {_literal(quality.SENTENCE_END + "$")})
                OR (chars >= 80 AND regexp_matches(bare, {_literal(quality.SENTENCE_END + " ")})))
    ) AS removed
    FROM measured_lines
),
by_lines AS (
    SELECT doc_id, sum(symbols)::BIGINT AS n_symbols, sum(chars) AS all_chars,
           count(*) FILTER (chars > 0) - count(DISTINCT line) FILTER (chars > 0) AS n_dup_lines,
           count(*) FILTER (removed) AS n_removed_lines,
           sum(if(removed, chars, 0))::BIGINT AS removed_chars
    FROM judged_lines GROUP BY doc_id
),
words AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), {_WORD}) AS w FROM documents),
repeated AS (
    SELECT doc_id, i
    FROM (SELECT doc_id, w, unnest(range(1, len(w) - 3)) AS i FROM words)
    QUALIFY count(*) OVER (PARTITION BY doc_id, w[i], w[i + 1], w[i + 2], w[i + 3], w[i + 4]) > 1
),
covered AS (
    SELECT doc_id, count(DISTINCT place) AS n
    FROM (SELECT doc_id, unnest(range(i, i + 5)) AS place FROM repeated) GROUP BY doc_id
)
SELECT doc_id, len(w) AS n_words, coalesce(length(array_to_string(w, '')), 0) AS word_chars,
       n_symbols, n_dup_lines, coalesce(n, 0) AS n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
       NOT base_failed AND 2 * removed_chars <= all_chars AS kept,
       n_removed_lines, removed_chars
FROM words JOIN by_lines USING (doc_id) LEFT JOIN covered USING (doc_id)
"""

BENCHMARK_OVERLAP = rf"""
WITH doc_words AS (
    SELECT doc_id, regexp_extract_all({_LOWER}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS w
    FROM documents
),
item_words AS (
    SELECT item_id, regexp_extract_all({_LOWER}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS w,
           least(len(w), 10) AS n
    FROM benchmark WHERE n > 0
),
item_windows AS (
    SELECT item_id, array_to_string(w[i : i + n - 1], ' ') AS passage
    FROM (SELECT *, unnest(range(1, len(w) - n + 2)) AS i FROM item_words)
),
doc_windows AS (
    SELECT doc_id, i, n, array_to_string(w[i : i + n - 1], ' ') AS passage
    FROM (
        SELECT *, unnest(range(1, len(w) - n + 2)) AS i
        FROM (SELECT *, unnest((SELECT list(DISTINCT n) FROM item_words)) AS n FROM doc_words)
    )
),
hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit,
           list_sort(list(DISTINCT item_id::VARCHAR)) AS items
    FROM (
        SELECT doc_id, item_id, unnest(range(i, i + n)) AS place
        FROM doc_windows JOIN item_windows USING (passage)
    )
    GROUP BY doc_id
)
SELECT doc_id, len(w) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       items IS NOT NULL AS contaminated
FROM doc_words LEFT JOIN hits USING (doc_id)
"""

DEDUPLICATED_LINES = f"""
WITH lines AS ({_LINES}),
runs AS (
    SELECT doc_id, numbers[:size] AS numbers, array_to_string(texts[:size], chr(10)) AS run
    FROM (
        SELECT *, unnest(range(1, len(numbers) + 1)) AS size
        FROM (
            SELECT doc_id, list(number) OVER ahead AS numbers, list(bare) OVER ahead AS texts
            FROM lines WHERE bare <> ''
            WINDOW ahead AS (
                PARTITION BY doc_id ORDER BY number ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING
            )
        )
    )
    WHERE size = 3 OR len(regexp_extract_all(run, {_WORD})) >= 5
),
passages AS (
    SELECT doc_id, i, array_to_string(w[i:i + 49], ' ') AS passage
    FROM (
        SELECT *, unnest(range(1, len(w) - 48)) AS i
        FROM (SELECT doc_id, regexp_extract_all(text, {_WORD}) AS w FROM documents)
    )
),
copied_words AS (
    SELECT DISTINCT doc_id, unnest(range(i, i + 50)) AS i, true AS copied
    FROM (FROM passages QUALIFY row_number() OVER (PARTITION BY passage ORDER BY doc_id, i) > 1)
),
words AS (
    SELECT doc_id, number, word, row_number() OVER (PARTITION BY doc_id ORDER BY number, nth) AS i
    FROM (
        SELECT doc_id, number, unnest(w) AS word, generate_subscripts(w, 1) AS nth
        FROM (SELECT *, regexp_extract_all(line, {_WORD} || {_SPACES}) AS w FROM lines)
    )
),
cut_lines AS (
    SELECT doc_id, number,
           trim(string_agg(word, '' ORDER BY i) FILTER (copied IS NULL), {_WHITE_SPACE}) AS kept
    FROM words LEFT JOIN copied_words USING (doc_id, i)
    GROUP BY doc_id, number HAVING count(copied) > 0
),
removed AS (
    SELECT doc_id, unnest(numbers) AS number, true AS gone
    FROM (FROM runs QUALIFY row_number() OVER (PARTITION BY run ORDER BY doc_id, numbers) > 1)
    UNION SELECT doc_id, number, true FROM cut_lines WHERE kept IS NULL
),
cleaned AS (
    SELECT doc_id, count(gone) AS n_removed_lines,
           count(gone) FILTER (gone_before IS NULL) AS n_removed_runs,
           string_agg(new_line, chr(10) ORDER BY number) FILTER (gone IS NULL) AS rest
    FROM (
        SELECT *, lag(gone) OVER (PARTITION BY doc_id ORDER BY number) AS gone_before,
               if(kept IS NULL, line, replace(line, bare, kept)) AS new_line
        FROM lines
        LEFT JOIN removed USING (doc_id, number) LEFT JOIN cut_lines USING (doc_id, number)
    )
    GROUP BY doc_id
)
SELECT doc_id, n_removed_lines, n_removed_runs, if(text IS NULL, NULL, coalesce(rest, '')) AS text
FROM documents JOIN cleaned USING (doc_id)
"""

NEAR_DUPLICATES = f"""
WITH RECURSIVE shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', w[i], w[i + 1], w[i + 2], w[i + 3], w[i + 4]) AS shingle
    FROM (
        SELECT *, unnest(range(1, greatest(len(w) - 3, 2))) AS i
        FROM (SELECT doc_id, regexp_extract_all({_LOWER}, {_WORD}) AS w FROM documents)
        WHERE len(w) > 0
    )
),
sizes AS (SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id),
links AS (
    SELECT one, other
    FROM (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
        FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
    )
    JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 85 * (a.size + b.size - shared)
),
reached(doc_id, node) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, other FROM reached JOIN links ON node = one
)
SELECT doc_id, coalesce(any_value(size), 0) AS n_shingles, min(node) AS component_id,
       doc_id = min(node) AS kept
FROM reached LEFT JOIN sizes USING (doc_id) GROUP BY doc_id
"""
