-- Reference result of the sender_activity_summary query, in DuckDB SQL over the raw tables.
WITH pay AS (SELECT DISTINCT * FROM payments)
SELECT user_id, COUNT(*) AS txns, CAST(SUM(is_fraud) AS BIGINT) AS frauds,
  CAST(SUM(CAST(amount AS DECIMAL(20, 2))) AS DOUBLE) AS amount_total,
  MIN(timestamp) AS first_ts, MAX(timestamp) AS last_ts,
  COUNT(*) FILTER (WHERE is_night_transaction = 1) AS night_txns
FROM pay GROUP BY user_id
