"""DuckDB reference SQL for the text query columns that have an exact specification."""

_WORDS = r"regexp_extract_all({}, '[^\x20\x09-\x0D]+')"
_LOWER = "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

URL_RULES = f"""
WITH parsed AS (
    SELECT page_id, {_LOWER.format("regexp_extract(url, '://([^/?#]*)', 1)")} AS host,
        regexp_extract(url, '://[^/?#]*([^?#]*)', 1) AS path
    FROM (SELECT page_id, coalesce(url, '') AS url FROM pages)
), rules(rule_host, rule_path) AS (
    VALUES ('com', '/'), ('example.com', '/en/'), ('www.example.com', '/en/'),
        ('net', '/es/'), ('net', '/fr/')
)
SELECT page_id, host, path, arg_max(rule_host || rule_path, length(rule_host || rule_path)) AS rule
FROM parsed LEFT JOIN rules
    ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
GROUP BY ALL
"""

WORD_AND_LINE_COUNTS = f"""
WITH docs AS (
    SELECT doc_id, text, {_WORDS.format("text")} AS words,
        [line FOR line IN string_split(text, chr(10)) IF len({_WORDS.format("line")}) > 0] AS lines
    FROM (SELECT doc_id, coalesce(text, '') AS text FROM documents)
), windows AS (
    SELECT doc_id, unnest(range(len(words) - 7)) AS start,
        unnest([array_to_string(words[i + 1:i + 8], ' ') FOR i IN range(len(words) - 7)]) AS run
    FROM docs
), repeated AS (
    SELECT doc_id, count(DISTINCT place) AS n_repeat_words
    FROM (
        SELECT doc_id, unnest(range(start, start + 8)) AS place
        FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1)
    )
    GROUP BY doc_id
)
SELECT *, n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM (
    SELECT doc_id, len(words) AS n_words,
        coalesce(list_sum([length(word) FOR word IN words]), 0)::BIGINT AS word_chars,
        len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(n_repeat_words, 0) AS n_repeat_words
    FROM docs LEFT JOIN repeated USING (doc_id)
)
"""

NEAR_DUPLICATE_CLASSES = f"""
WITH RECURSIVE docs AS (
    SELECT doc_id, {_WORDS.format(_LOWER.format("coalesce(text, '')"))} AS words FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest([
        array_to_string(words[i + 1:i + 5], ' ') FOR i IN range(greatest(len(words) - 4, 1))
    ]) AS shingle
    FROM docs WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM docs LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), sized AS (
    FROM shingles JOIN sizes USING (doc_id)
), links AS (
    SELECT a.doc_id AS src, b.doc_id AS dst
    FROM sized a JOIN sized b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY src, dst, a.n, b.n
    HAVING 100 * count(*) >= 80 * (a.n + b.n - count(*))
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM docs
    UNION SELECT doc_id, dst FROM reached JOIN links ON other = src
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id,
    (SELECT count(*) FROM links WHERE src = doc_id) AS n_links
FROM sizes JOIN reached USING (doc_id)
GROUP BY doc_id, n
"""
