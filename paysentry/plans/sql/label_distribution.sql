-- Reference result of the label_distribution query, in DuckDB SQL over the raw tables.
WITH pay AS (SELECT DISTINCT * FROM payments)
SELECT is_fraud, COUNT(*) AS txns FROM pay WHERE is_fraud IS NOT NULL GROUP BY is_fraud ORDER BY txns DESC, is_fraud
