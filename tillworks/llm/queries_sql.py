"""DuckDB reference SQL for the parts of `tillworks.llm.queries` that SQL can express.

The components query reproduces the full result. The others cover only model-independent columns.
"""

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _ascii_lower(expr: str) -> str:
    return f"translate({expr}, '{_UPPER}', '{_UPPER.lower()}')"


def _tokenize(expr: str) -> str:
    return rf"regexp_extract_all(coalesce({expr}, ''), '[^ \t-\r]+')"


NEAR_DUPLICATE_COMPONENTS = f"""
WITH RECURSIVE
shingles AS (
    SELECT DISTINCT doc_id, unnest(
        [array_to_string(words[n : n + 3], ' ') FOR n IN range(1, greatest(len(words) - 2, 2))]
    ) AS shingle
    FROM (SELECT doc_id, {_tokenize(_ascii_lower("text"))} AS words FROM documents) WHERE len(words) > 0
),
sizes AS (SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id),
shared AS (
    SELECT a.doc_id AS src, b.doc_id AS dst, count(*) AS size
    FROM shingles AS a JOIN shingles AS b USING (shingle) GROUP BY ALL
),
links AS MATERIALIZED (
    SELECT src, dst
    FROM shared AS s JOIN sizes AS a ON a.doc_id = src JOIN sizes AS b ON b.doc_id = dst
    WHERE 100 * s.size >= 85 * (a.size + b.size - s.size)
),
reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION SELECT doc_id, dst FROM reached JOIN links ON src = other
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, min(other) AS component_id
FROM reached LEFT JOIN sizes USING (doc_id) GROUP BY ALL"""

# Bitwise CRC-32 of the id's digits; 3988292384 is the reversed CRC-32 polynomial.
_ID_CRC32 = """xor(4294967295, list_reduce(
    flatten([[ascii(d)::BIGINT >> n & 1 FOR n IN range(8)] FOR d IN split(doc_id::TEXT, '')]),
    lambda crc, next: xor(crc >> 1, (xor(crc, next) & 1) * 3988292384), 4294967295))"""

UNIGRAM_SCORES = f"""
WITH texts AS MATERIALIZED (SELECT *, {_ID_CRC32} % 7 = 2 AS held_out FROM documents),
tokens AS (
    SELECT doc_id, held_out, unnest({_tokenize(_ascii_lower("text"))} || [' ']) AS token FROM texts
),
counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
    sum(log10((coalesce(c, 0) + 1) / (n + v + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals GROUP BY ALL"""

LONGEST_URL_RULES = f"""
WITH rules(site, prefix) AS (
    VALUES ('org', '/'), ('example.org', '/es/'), ('example.org', '/en/1'), ('com', '/fr/'),
        ('com', '/de/')
),
urls AS (
    SELECT page_id, {_ascii_lower("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")} AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, arg_max(site || prefix, length(site || prefix)) AS rule
FROM urls LEFT JOIN rules ON ends_with('.' || host, '.' || site) AND starts_with(path, prefix)
GROUP BY ALL"""

BASE_QUALITY_RULES = rf"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS content, {_tokenize("text")} AS words,
        [line FOR line IN split(content, chr(10)) IF regexp_matches(line, '[^ \t-\r]')] AS lines
    FROM documents
),
repeated AS (
    SELECT doc_id, start
    FROM (
        SELECT doc_id, unnest(range(1, len(words) - 6)) AS start,
            unnest([words[n : n + 7] FOR n IN range(1, len(words) - 6)]) AS run
        FROM texts
    )
    QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1
),
covered AS (
    SELECT doc_id, count(DISTINCT place) AS places
    FROM (SELECT doc_id, unnest(range(start, start + 8)) AS place FROM repeated) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(content, '[ \t-\r]', '', 'g')) AS word_chars,
    len(regexp_extract_all(content, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(places, 0) AS n_repeat_words,
    n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (doc_id)"""

DOCUMENT_SIZES = """
SELECT doc_id, strlen(coalesce(text, '')) + 1 AS size, 'bytes' AS law, NULL::INT AS grown_shard
FROM documents"""
