-- Reference result of the fraud_rate query, in DuckDB SQL over the raw tables.
WITH pay AS (SELECT DISTINCT * FROM payments)
SELECT COUNT(*) AS txns, COUNT(*) FILTER (WHERE is_fraud = 1) AS frauds,
  100.0::DOUBLE * COUNT(*) FILTER (WHERE is_fraud = 1) / COUNT(*) AS fraud_rate_pct
FROM pay
