"""Brute-force DuckDB SQL equivalents of the exact queries in ``queries.neighborhoods``."""

WITH_VECTORS = """
WITH vectors AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS embedding FROM embeddings
    WHERE len(embedding) = 64 AND len(list_filter(embedding, lambda x: isfinite(x))) = 64
)"""

NEAREST_NEIGHBORS = f"""{WITH_VECTORS}
SELECT vec_id, row_number() OVER (PARTITION BY vec_id ORDER BY round(distance, 9), neighbor_id)::INT AS rank,
    neighbor_id, distance
FROM (
    SELECT a.vec_id, b.vec_id AS neighbor_id, list_distance(a.embedding, b.embedding) AS distance
    FROM vectors AS a JOIN vectors AS b ON a.vec_id != b.vec_id
)
QUALIFY rank <= 14"""
