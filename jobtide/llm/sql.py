"""Brute-force DuckDB reference implementations of some corpus queries, used by the tests."""

from jobtide.llm.quality_rules import STOP_WORDS

_WORDS_SQL = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_STOP_WORDS = [
    form for word in STOP_WORDS for form in (word, word.capitalize(), word.upper())
]

SUBSTRING_DEDUP_SQL = f"""
WITH texts AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts),
windows AS (
    SELECT *,
           CASE WHEN count(*) OVER ahead = 50 THEN string_agg(word, ' ') OVER ahead END AS passage
    FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
),
judged AS (
    SELECT doc_id, place, word,
           passage IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS repeats
    FROM windows
),
covered AS (
    SELECT *,
           bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS removed
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), ''))
           AS kept_sha256
FROM texts LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""

JACCARD_COMPONENTS_SQL = f"""
WITH RECURSIVE lowered AS (
    SELECT doc_id,
           translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
),
texts AS (SELECT doc_id, {_WORDS_SQL} AS words FROM lowered),
sets AS (
    SELECT doc_id, list_distinct([
        array_to_string(words[i:i + 3], ' ')
        FOR i IN range(1, greatest(len(words) - 2, 2)) IF len(words) > 0
    ]) AS shingles
    FROM texts
),
listed AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT a.doc_id, b.doc_id AS other
    FROM listed a JOIN listed b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
),
reached AS (
    SELECT doc_id, doc_id AS other FROM sets
    UNION
    SELECT reached.doc_id, links.other FROM reached JOIN links ON links.doc_id = reached.other
)
SELECT doc_id, len(shingles) AS n_shingles,
       (SELECT min(other) FROM reached WHERE reached.doc_id = sets.doc_id) AS component_id,
       (SELECT count(*) FROM links WHERE links.doc_id = sets.doc_id) AS n_links
FROM sets
"""

QUALITY_RULES_SQL = rf"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS whole, {_WORDS_SQL} AS words,
           [l FOR l IN string_split(whole, chr(10))
            IF regexp_matches(l, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
),
windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 3)) AS start,
           unnest([words[i:i + 4] FOR i IN range(1, len(words) - 3)]) AS passage
    FROM texts
),
repeats AS (
    SELECT doc_id, count(DISTINCT start + step) AS n_repeat_words
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, passage) > 1), range(5) t(step)
    GROUP BY doc_id
),
counts AS (
    SELECT doc_id, len(words) AS n_words,
           coalesce(length(array_to_string(words, '')), 0) AS word_chars,
           len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(n_repeat_words, 0) AS n_repeat_words,
           len([w FOR w IN words IF list_contains({_STOP_WORDS}, w)]) AS n_stop_words,
           len(lines) AS n_lines,
           len([l FOR l IN lines IF regexp_matches(l, '^[\x20\x09-\x0D]*[-*•‣◦▪]')]) AS n_bullets,
           len([l FOR l IN lines IF regexp_matches(l, '(\.\.\.|…)[\x20\x09-\x0D]*$')]) AS n_ellipses
    FROM texts LEFT JOIN repeats USING (doc_id)
),
judged AS (
    SELECT *, concat_ws(',',
        if(n_words < 10, 'n_words', NULL),
        if(5 * n_repeat_words > n_words, 'repeat_word_ratio', NULL),
        if(n_words = 0 OR word_chars NOT BETWEEN 3 * n_words AND 10 * n_words,
           'mean_word_length', NULL),
        if(10 * n_symbols > n_words, 'symbol_ratio', NULL),
        if(n_words >= 50 AND 50 * n_stop_words < n_words, 'stop_word_ratio', NULL),
        if(10 * n_dup_lines > 4 * n_lines, 'dup_line_ratio', NULL),
        if(10 * n_bullets > 9 * n_lines, 'bullet_line_ratio', NULL),
        if(10 * n_ellipses > 3 * n_lines, 'ellipsis_line_ratio', NULL)
    ) AS failed_rules
    FROM counts
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
       failed_rules = '' AS kept, failed_rules
FROM judged
"""
