"""Brute-force DuckDB reference queries for the corpus jobs that have exact results."""

_LOWERED = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_BETWEEN_SPACE = r"'[^\x20\x09-\x0D]+'"
_BETWEEN_PUNCTUATION = r"'[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'"

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE
split AS (SELECT doc_id, regexp_extract_all({_LOWERED}, {_BETWEEN_SPACE}) AS w FROM documents),
shingles AS (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(w[i:i + 3], ' ') FOR i IN range(1, greatest(len(w) - 2, 2))]) AS s
    FROM split WHERE len(w) > 0
),
sizes AS (SELECT doc_id, count(*) AS n FROM shingles GROUP BY ALL),
links AS (
    SELECT one, other
    FROM (SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
          FROM shingles a JOIN shingles b USING (s) GROUP BY ALL)
    JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 80 * (a.n + b.n - shared)
),
reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION SELECT doc_id, links.other FROM reached JOIN links ON links.one = reached.other
)
SELECT doc_id, coalesce(any_value(n), 0) AS n_shingles, min(other) AS component_id,
    doc_id = min(other) AS kept
FROM reached LEFT JOIN sizes USING (doc_id) GROUP BY doc_id
"""

NEAREST_VECTORS = """
WITH numbers AS (
    SELECT vec_id, generate_subscripts(embedding, 1) AS place,
        unnest([floor(256 * x::DOUBLE) FOR x IN embedding]) AS x
    FROM embeddings WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
),
scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, sum(q.x * c.x)::BIGINT AS score
    FROM numbers q JOIN numbers c USING (place)
    WHERE q.vec_id % 50 = 0 AND q.vec_id <> c.vec_id GROUP BY ALL
)
SELECT query_id, (row_number() OVER best_first)::INT AS rank, vec_id, score FROM scores
WINDOW best_first AS (PARTITION BY query_id ORDER BY score DESC, vec_id)
QUALIFY rank <= 5
"""

BENCHMARK_OVERLAP = f"""
WITH
split AS (SELECT doc_id, regexp_extract_all({_LOWERED}, {_BETWEEN_PUNCTUATION}) w FROM documents),
items AS (SELECT item_id, regexp_extract_all({_LOWERED}, {_BETWEEN_PUNCTUATION}) w FROM benchmark),
sought AS (
    SELECT item_id::VARCHAR AS item, least(len(w), 13) AS size,
        unnest([w[i:i + 12] FOR i IN range(1, greatest(len(w) - 11, 2))]) AS run
    FROM items WHERE len(w) > 0
),
runs AS (
    SELECT doc_id, size, unnest(range(1, len(w) - size + 2)) AS start,
        unnest([w[i:i + size - 1] FOR i IN range(1, len(w) - size + 2)]) AS run
    FROM split, (SELECT DISTINCT size FROM sought)
),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS words, count(DISTINCT item) AS items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM (SELECT doc_id, item, unnest(range(start, start + size)) AS word
          FROM runs JOIN sought USING (size, run))
    GROUP BY ALL
)
SELECT doc_id, len(w) AS n_words, coalesce(words, 0) AS n_hit, coalesce(items, 0) AS n_items,
    sha256(coalesce(listed, '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM split LEFT JOIN hits USING (doc_id)
"""

REPEATED_PASSAGES = f"""
WITH
split AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), {_BETWEEN_SPACE}) w FROM documents),
runs AS (
    SELECT doc_id, unnest(range(1, len(w) - 48)) AS start,
        unnest([array_to_string(w[i:i + 49], ' ') FOR i IN range(1, len(w) - 48)]) AS run
    FROM split
),
removed AS (
    SELECT DISTINCT doc_id, unnest(range(start, start + 50)) AS place
    FROM (FROM runs QUALIFY doc_id > min(doc_id) OVER (PARTITION BY run))
),
kept AS (
    SELECT doc_id, count(*) AS words, string_agg(word, ' ' ORDER BY place) AS joined
    FROM (SELECT doc_id, unnest(w) AS word, generate_subscripts(w, 1) AS place FROM split)
    ANTI JOIN removed USING (doc_id, place) GROUP BY ALL
)
SELECT doc_id, len(w) AS n_words, len(w) - coalesce(words, 0) AS n_removed,
    sha256(coalesce(joined, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (doc_id)
"""
