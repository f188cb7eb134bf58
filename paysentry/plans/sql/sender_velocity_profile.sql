-- Reference result of the sender_velocity_profile query, in DuckDB SQL over the raw tables.
WITH pay AS (SELECT DISTINCT * FROM payments WHERE user_id IS NOT NULL),
gaps AS (
  SELECT user_id, is_fraud,
    CAST(epoch_us(timestamp) - LAG(epoch_us(timestamp)) OVER (PARTITION BY user_id ORDER BY timestamp, transaction_id) AS DOUBLE)
      / 60000000.0 AS minutes
  FROM pay
)
SELECT user_id,
  COUNT(*) AS txns,
  COUNT(minutes) AS repeat_txns,
  COUNT(*) FILTER (WHERE minutes <= 60.0) AS quick_repeats,
  CASE WHEN COUNT(minutes) > 0
       THEN CAST(COUNT(*) FILTER (WHERE minutes <= 60.0) AS DOUBLE) / COUNT(minutes) END AS quick_repeat_share,
  AVG(minutes) AS avg_gap_minutes,
  MIN(minutes) AS min_gap_minutes,
  COUNT(*) FILTER (WHERE is_fraud = 1) AS frauds,
  COUNT(*) FILTER (WHERE minutes <= 60.0 AND is_fraud = 1) AS quick_repeat_frauds
FROM gaps
GROUP BY user_id
