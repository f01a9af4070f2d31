-- Every title and employer name with its folded words, and the two-word terms among them.
folded AS (
    SELECT text,
           regexp_extract_all(replace(lower(strip_accents(text)), 'đ', 'd'), '[a-z0-9]+') AS words,
           coalesce(array_to_string(words, ' '), '') AS key
    FROM (SELECT subject AS text FROM parsed_postings UNION SELECT company_name FROM parsed_postings)
    WHERE text IS NOT NULL
),
terms AS (
    SELECT DISTINCT text,
           unnest([words[i] || ' ' || words[i + 1] FOR i IN range(1, len(words))]) AS term
    FROM folded
)
