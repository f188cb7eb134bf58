-- Reference result of the enrich_raw_payments query, in DuckDB SQL over the raw tables.
WITH pay AS (SELECT DISTINCT * FROM payments),
prev AS (
  SELECT transaction_id,
    CAST(epoch_us(timestamp) - LAG(epoch_us(timestamp)) OVER (PARTITION BY user_id ORDER BY timestamp, transaction_id) AS DOUBLE)
      / 60000000.0 AS time_since_last_txn_min
  FROM pay
),
vel AS (
  SELECT a.transaction_id, CAST(LEAST(COUNT(b.transaction_id), 4) AS INTEGER) AS transaction_velocity
  FROM pay a LEFT JOIN pay b ON a.user_id = b.user_id AND b.timestamp >= a.timestamp - INTERVAL 60 MINUTE
    AND b.timestamp < a.timestamp
  GROUP BY a.transaction_id
),
snap AS (
  SELECT p.transaction_id, p.amount, p.transaction_type, p.timestamp, u.city_tier AS user_city_tier,
    u.kyc_status AS user_kyc_status, u.avg_monthly_transactions AS user_avg_monthly_txn,
    u.avg_transaction_value AS user_avg_txn_value, u.user_loyalty_score
  FROM pay p LEFT JOIN payers u ON p.user_id = u.user_id
)
SELECT s.transaction_id, CAST(s.timestamp AS DATE) AS date, CAST(hour(s.timestamp) AS INTEGER) AS hour_of_day,
  dayname(s.timestamp) AS day_of_week,
  CAST(CASE WHEN isodow(s.timestamp) IN (6, 7) THEN 1 ELSE 0 END AS INTEGER) AS is_weekend,
  CAST(CASE WHEN hour(s.timestamp) < 6 OR hour(s.timestamp) >= 22 THEN 1 ELSE 0 END AS INTEGER) AS is_night_transaction,
  prev.time_since_last_txn_min, vel.transaction_velocity, s.user_city_tier, s.user_kyc_status,
  s.user_avg_monthly_txn, s.user_avg_txn_value, s.user_loyalty_score,
  CASE WHEN ABS(s.amount - s.user_avg_txn_value) / NULLIF(s.user_avg_txn_value + 1, 0) > 10 THEN 10.0 ELSE ABS(s.amount - s.user_avg_txn_value) / NULLIF(s.user_avg_txn_value + 1, 0) END AS amount_deviation_score,
  CAST(CASE WHEN s.transaction_type IN ('Bill Payment', 'Subscription', 'EMI') THEN 1 ELSE 0 END AS INTEGER) AS recurring_payment_flag,
  CASE WHEN s.user_avg_monthly_txn / 50.0 > 1 THEN 1.0 ELSE s.user_avg_monthly_txn / 50.0 END AS transaction_frequency_score
FROM snap s JOIN prev USING (transaction_id) JOIN vel USING (transaction_id)
