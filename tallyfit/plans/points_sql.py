"""DuckDB reference queries for the jobs in ``points``."""

from tallyfit.plans.common_sql import STATISTICS

DENSE_VECTORS = """
SELECT point_id, label,
       CASE WHEN indices IS NULL THEN entries
            ELSE list_transform(range(dim),
                                lambda n: coalesce(entries[list_position(indices, n)], 0))
       END AS features
FROM labeled_points
WHERE if(indices IS NULL, len(entries), dim) >= 1
  AND len(list_filter(entries, lambda entry: isfinite(entry))) = len(entries)
  AND (indices IS NULL OR (
          len(indices) = len(entries)
          AND indices = list_filter(range(dim), lambda n: list_contains(indices, n))))
"""

SPARSE_VECTORS = f"""
SELECT point_id, label, len(features)::INT AS width,
       list_filter(range(len(features)), lambda n: features[n + 1] <> 0)::INT[] AS indices,
       list_filter(features, lambda entry: entry <> 0) AS entries
FROM ({DENSE_VECTORS})
"""

MATRIX_SHAPE = f"""
SELECT count(*) AS row_count, coalesce(max(width), 0) AS column_count,
       count(*) FILTER (width < widest) AS narrower_rows,
       coalesce(sum(len(entries)), 0)::BIGINT AS nonzero_count,
       (SELECT count(*) FROM labeled_points) - count(*) AS invalid_rows
FROM (SELECT *, max(width) OVER () AS widest FROM ({SPARSE_VECTORS}))
"""

MATRIX_PROFILE = f"""
SELECT (place - 1)::INT AS position, count(value) AS value_count,
       count(*) FILTER (value <> 0) AS nonzero_count, {STATISTICS}
FROM (SELECT place, if(isfinite(entry), entry::DOUBLE, NULL) AS value
      FROM (SELECT generate_subscripts(embedding, 1) AS place, unnest(embedding) AS entry
            FROM embeddings))
GROUP BY place
"""
