"""Brute-force DuckDB reference queries for the corpus jobs.

Each query returns only the columns determined by the input alone. Columns that depend on a fitted
model or a hash, such as a score or which documents a mix samples, are omitted.
"""

from string import ascii_lowercase, ascii_uppercase

_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"
_TEXT = "coalesce(text, '')"
_LOWER_TEXT = f"translate({_TEXT}, '{ascii_uppercase}', '{ascii_lowercase}')"

# Bitwise CRC-32 of the document ID. The constants are the standard polynomial and mask.
_DOC_ID_CRC32 = """xor(4294967295, list_reduce(
    flatten([[ascii(c), 0, 0, 0, 0, 0, 0, 0] FOR c IN split(doc_id::VARCHAR, '')])::BIGINT[],
    lambda crc, byte: xor(xor(crc, byte) >> 1, (xor(crc, byte) & 1) * 3988292384),
    4294967295))"""


def _ngrams_sql(text_expr: str, n: int) -> str:
    """Build a query for the n-gram (``run``) of up to ``n`` words at each 1-based ``place``."""
    word_exprs = ", ".join(f"lead(word, {offset}) OVER in_text" for offset in range(n))
    return f"""
    SELECT doc_id, n_words, place, concat_ws(' ', {word_exprs}) AS run
    FROM (
        SELECT doc_id, len(words) AS n_words, unnest(words) AS word,
               generate_subscripts(words, 1) AS place
        FROM (SELECT doc_id, regexp_extract_all({text_expr}, {_WORD_PATTERN}) AS words FROM documents))
    WINDOW in_text AS (PARTITION BY doc_id ORDER BY place)"""


# Water-filling: sources hit their cap in order of size / weight. The level (words per unit of
# weight) is the maximum that any prefix of capped sources leaves for the remaining sources.
SOURCE_TARGETS = f"""
WITH sizes AS (
    SELECT doc_id, source, len(regexp_extract_all({_TEXT}, {_WORD_PATTERN})) AS size FROM documents),
sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
           [3, 1, 2][1 + (row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3] AS weight
    FROM sizes GROUP BY source),
levels AS (
    SELECT (2 * sum(source_size) OVER later - 0.5 * sum(source_size) OVER ())
           / sum(weight) OVER later AS level
    FROM sources WINDOW later AS (ORDER BY source_size / weight DESC))
SELECT doc_id, size, source_size,
       least(2 * source_size, weight * (SELECT max(level) FROM levels))::DOUBLE AS target
FROM sizes JOIN sources ON sizes.source IS NOT DISTINCT FROM sources.source
"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE shingles AS (
    SELECT DISTINCT doc_id, run FROM ({_ngrams_sql(_LOWER_TEXT, 5)})
    WHERE place <= greatest(n_words - 4, 1)),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT one.doc_id AS a, other.doc_id AS b
    FROM sized one JOIN sized other USING (run)
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 85 * (one.size + other.size - count(*))),
reached(doc_id, member) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, b FROM reached JOIN links ON member = a)
SELECT doc_id, coalesce(any_value(size), 0) AS n_shingles, min(member) AS component_id,
       doc_id = min(member) AS kept
FROM reached LEFT JOIN (SELECT DISTINCT doc_id, size FROM sized) USING (doc_id)
GROUP BY doc_id
"""

URL_RULE_MATCHES = f"""
WITH rules(domain, prefix) AS (
    VALUES ('net', '/'), ('example.net', '/en/'), ('example.com', '/de/'), ('org', '/fr/')),
parts AS (
    SELECT page_id,
           regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', ['host', 'path']) AS part
    FROM pages),
urls AS (
    SELECT page_id, translate(part.host, '{ascii_uppercase}', '{ascii_lowercase}') AS host,
           part.path AS path
    FROM parts)
SELECT page_id, host, path, arg_max(domain || prefix, length(domain || prefix)) AS rule
FROM urls LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
GROUP BY page_id, host, path
"""

ARCHIVED_PAYLOADS = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
referring AS (
    SELECT *, CASE WHEN strlen(payload) >= 100
                   THEN nullif(min(page_id) OVER (PARTITION BY payload), page_id) END AS refers_to
    FROM payloads)
SELECT page_id, strlen(payload) AS payload_bytes, sha256(payload) AS payload_digest,
       if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM referring
"""

QUALITY_COUNTS = f"""
WITH repeated_runs AS (
    SELECT doc_id, place FROM ({_ngrams_sql(_TEXT, 8)})
    WHERE place <= n_words - 7
    QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1),
repeats AS (
    SELECT doc_id, count(DISTINCT covered) AS repeated
    FROM (SELECT doc_id, unnest(range(place, place + 8)) AS covered FROM repeated_runs)
    GROUP BY doc_id),
pieces AS (
    SELECT doc_id, regexp_extract_all({_TEXT}, {_WORD_PATTERN}) AS words,
           regexp_extract_all({_TEXT}, '[#*$%&|<>]') AS symbols,
           [line FOR line IN split({_TEXT}, chr(10)) IF regexp_matches(line, {_WORD_PATTERN})] AS lines
    FROM documents)
SELECT doc_id, len(words) AS n_words,
       coalesce(list_sum([length(word) FOR word IN words]), 0)::BIGINT AS word_chars,
       len(symbols) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(repeated, 0) AS n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM pieces LEFT JOIN repeats USING (doc_id)
"""

# A space serves as the end-of-text token because it cannot collide with a word.
UNIGRAM_SCORES = f"""
WITH folds AS (SELECT doc_id, text, {_DOC_ID_CRC32} % 5 = 1 AS held_out FROM documents),
tokens AS (
    SELECT doc_id, held_out, unnest(regexp_extract_all({_LOWER_TEXT}, {_WORD_PATTERN}) || [' ']) AS token
    FROM folds),
counts AS (SELECT token, count(*) AS uses FROM tokens WHERE NOT held_out GROUP BY token)
SELECT doc_id, held_out, count(*) AS n_tokens, count(uses) AS n_known,
       (SELECT count(*) FROM tokens WHERE NOT held_out) AS train_tokens,
       sum(log10(coalesce(uses, 0) + 0.5))
       - count(*) * (SELECT log10(coalesce(sum(uses + 0.5), 0) + 0.5) FROM counts) AS base_score
FROM tokens LEFT JOIN counts USING (token)
GROUP BY doc_id, held_out
"""
