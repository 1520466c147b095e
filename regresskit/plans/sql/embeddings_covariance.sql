-- Pairwise-complete sample covariance of the first 64 embedding dimensions.
WITH kept AS (
  SELECT vec_id, embedding FROM embeddings WHERE embedding IS NOT NULL AND len(embedding) >= 64
),
long AS (
  SELECT vec_id, d AS dim, CASE WHEN (lower(embedding[d + 1]::DOUBLE::VARCHAR) LIKE '%nan') THEN NULL ELSE embedding[d + 1]::DOUBLE END AS value
  FROM kept, range(64) AS r(d)
)
SELECT a.dim::INTEGER AS dim_a, b.dim::INTEGER AS dim_b, count(*)::BIGINT AS n, covar_samp(a.value, b.value) AS cov
FROM long a JOIN long b ON a.vec_id = b.vec_id
WHERE a.value IS NOT NULL AND b.value IS NOT NULL
GROUP BY a.dim, b.dim
