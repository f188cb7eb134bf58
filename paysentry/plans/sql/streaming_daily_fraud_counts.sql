-- Reference result of the streaming_daily_fraud_counts query, in DuckDB SQL over the raw tables.
WITH pay AS (SELECT DISTINCT * FROM payments)
SELECT date, COUNT(*) AS txns, CAST(SUM(is_fraud) AS BIGINT) AS fraud_txns,
  CAST(SUM(CAST(amount AS DECIMAL(20, 2))) AS DOUBLE) AS amount_total
FROM pay GROUP BY date
