"""DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

NEAREST_VECTORS = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS whole
    FROM embeddings WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding]))
SELECT query_id, (row_number() OVER best_first)::INT AS rank, vec_id, score
FROM (SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.whole, c.whole)::BIGINT AS score
      FROM vectors q JOIN vectors c ON q.vec_id != c.vec_id
      WHERE q.vec_id % 50 = 0)
WINDOW best_first AS (PARTITION BY query_id ORDER BY score DESC, vec_id)
QUALIFY rank <= 5"""
