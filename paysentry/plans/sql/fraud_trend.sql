-- Reference result of the fraud_trend query, in DuckDB SQL over the raw tables.
WITH pay AS (SELECT DISTINCT * FROM payments)
SELECT CAST(date_trunc('month', date) AS DATE) AS month_start, COUNT(*) AS txns,
  CAST(SUM(is_fraud) AS BIGINT) AS fraud_txns, 100.0::DOUBLE * SUM(is_fraud) / COUNT(*) AS fraud_rate_pct
FROM pay WHERE date IS NOT NULL GROUP BY 1 ORDER BY 1
