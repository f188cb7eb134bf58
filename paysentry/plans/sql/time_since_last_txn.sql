-- Reference result of the time_since_last_txn query, in DuckDB SQL over the raw tables.
WITH pay AS (SELECT DISTINCT * FROM payments)
SELECT transaction_id, user_id,
  CAST(epoch_us(timestamp) - LAG(epoch_us(timestamp)) OVER (PARTITION BY user_id ORDER BY timestamp, transaction_id) AS DOUBLE)
    / 60000000.0 AS minutes
FROM pay
