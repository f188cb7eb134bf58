-- Reference result of the streaming_velocity_alerts query, in DuckDB SQL over the raw tables.
WITH pay AS (SELECT DISTINCT * FROM payments),
w AS (SELECT user_id, time_bucket(INTERVAL 10 MINUTE, timestamp) AS window_start, is_fraud FROM pay)
SELECT user_id, window_start, window_start + INTERVAL 10 MINUTE AS window_end, COUNT(*) AS txns,
  CAST(SUM(is_fraud) AS BIGINT) AS frauds
FROM w GROUP BY user_id, window_start HAVING COUNT(*) >= 3
