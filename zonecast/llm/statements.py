"""Reference DuckDB SQL for the predefined queries, used to validate their results against a second engine."""

NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS weights
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT query.vec_id AS query_id, other.vec_id, list_dot_product(query.weights, other.weights)::BIGINT AS score
    FROM vectors query JOIN vectors other ON query.vec_id <> other.vec_id
    WHERE query.vec_id % 20 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scored
QUALIFY rank <= 20
"""

NEAR_DUPLICATE_CLASSES_SQL = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), shingles AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS n_shingles
    FROM (
        SELECT DISTINCT doc_id, words[place:place + 4] AS shingle
        FROM (SELECT *, unnest(generate_series(1, greatest(len(words) - 4, 1))) AS place FROM texts)
    )
), links AS (
    SELECT a.doc_id, b.doc_id AS other_id
    FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.n_shingles, b.n_shingles
    HAVING 5 * count(*) >= 4 * (a.n_shingles + b.n_shingles - count(*))
), reached (doc_id, other_id) AS (
    FROM links
    UNION
    SELECT reached.doc_id, links.other_id FROM reached JOIN links ON links.doc_id = reached.other_id
)
SELECT doc_id, class_id, n_links
FROM (SELECT doc_id, min(other_id) AS class_id FROM reached GROUP BY doc_id)
JOIN (SELECT doc_id, count(*) - 1 AS n_links FROM links GROUP BY doc_id) USING (doc_id)
"""
