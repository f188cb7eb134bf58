-- Reference result of the imbalance_ratio query, in DuckDB SQL over the raw tables.
WITH pay AS (SELECT DISTINCT * FROM payments),
r AS (SELECT p.* FROM pay p JOIN payers u ON p.user_id = u.user_id)
SELECT COUNT(*) FILTER (WHERE is_fraud = 0) AS negatives, COUNT(*) FILTER (WHERE is_fraud = 1) AS positives,
  CAST(COUNT(*) FILTER (WHERE is_fraud = 0) AS DOUBLE) / NULLIF(COUNT(*) FILTER (WHERE is_fraud = 1), 0) AS ratio
FROM r
