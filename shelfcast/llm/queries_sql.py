"""DuckDB reference SQL for the corpus queries that have an exact result, using brute-force all-pairs comparison."""

from string import ascii_lowercase, ascii_uppercase

LOWER_TEXT = f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
ALPHANUMERIC_WORDS = (
    rf"regexp_extract_all({LOWER_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)
SPACED_WORDS = rf"regexp_extract_all({LOWER_TEXT}, '[^\x20\x09-\x0D]+')"


def _word_ngrams_sql(texts: str) -> str:
    """Build SQL for all ``width``-word n-grams in ``texts`` (line, words, width). ``place`` is the start position."""
    return f"""
        SELECT line, width, place, string_agg(word, ' ') OVER run AS passage
        FROM (SELECT line, width, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM {texts})
        WINDOW run AS (PARTITION BY line, width ORDER BY place ROWS BETWEEN CURRENT ROW AND width - 1 FOLLOWING)
        QUALIFY count(*) OVER run = width
    """


BENCHMARK_OVERLAPS = f"""
WITH texts AS MATERIALIZED (SELECT row_number() OVER () AS line, doc_id, {ALPHANUMERIC_WORDS} AS words FROM documents),
items AS MATERIALIZED (
    SELECT row_number() OVER () AS line, item_id::VARCHAR AS item, {ALPHANUMERIC_WORDS} AS words,
        least(len(words), 13) AS width
    FROM benchmark
),
windows AS (SELECT DISTINCT item, passage FROM ({_word_ngrams_sql("items")}) JOIN items USING (line)),
passages AS ({_word_ngrams_sql("texts, (SELECT DISTINCT width FROM items WHERE width > 0)")}),
hits AS (
    SELECT line, count(DISTINCT word) AS hit_words, count(DISTINCT item) AS hit_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM (SELECT line, item, unnest(range(place, place + width)) AS word FROM passages JOIN windows USING (passage))
    GROUP BY line
)
SELECT doc_id, len(words) AS n_words, coalesce(hit_words, 0) AS n_hit, coalesce(hit_items, 0) AS n_items,
    sha256(coalesce(listed, '')) AS items_sha256, n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN hits USING (line)
"""

NEAREST_VECTORS = """
WITH vectors AS (
    SELECT vec_id::BIGINT AS vec_id, max([floor(256 * x::DOUBLE)::BIGINT FOR x IN embedding]) AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
    GROUP BY vec_id
),
scores AS (
    SELECT q.vec_id AS query_id, v.vec_id,
        coalesce(list_sum([pair[1] * pair[2] FOR pair IN list_zip(q.vector, v.vector)]), 0)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id != v.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scores
QUALIFY rank <= 5
"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE texts AS MATERIALIZED (
    SELECT row_number() OVER () AS line, doc_id, {SPACED_WORDS} AS words, least(len(words), 5) AS width FROM documents
),
shingles AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY line) AS size FROM (SELECT DISTINCT line, passage FROM ({_word_ngrams_sql("texts")}))
),
links AS MATERIALIZED (
    SELECT a.line, b.line AS other
    FROM shingles a JOIN shingles b ON a.passage = b.passage AND a.line != b.line
    GROUP BY a.line, b.line, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
),
reached(line, found_id) AS (
    SELECT line, doc_id FROM texts UNION SELECT other, found_id FROM reached JOIN links USING (line)
)
SELECT doc_id,
    (SELECT count(*) FROM shingles WHERE line = texts.line) AS n_shingles,
    (SELECT min(found_id) FROM reached WHERE line = texts.line) AS component_id,
    (SELECT count(*) FROM links WHERE line = texts.line) AS n_links
FROM texts
"""
