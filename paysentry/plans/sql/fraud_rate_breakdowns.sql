-- Reference result of the fraud_rate_breakdowns query, in DuckDB SQL over the raw tables.
WITH pay AS (SELECT DISTINCT * FROM payments)
SELECT 'hour_of_day' AS breakdown, CAST(hour_of_day AS VARCHAR) AS value, COUNT(*) AS txns,
  100.0::DOUBLE * SUM(is_fraud) / COUNT(*) AS fraud_rate_pct
FROM pay WHERE hour_of_day IS NOT NULL GROUP BY hour_of_day
UNION ALL
SELECT 'is_night_transaction' AS breakdown, CAST(is_night_transaction AS VARCHAR) AS value, COUNT(*) AS txns,
  100.0::DOUBLE * SUM(is_fraud) / COUNT(*) AS fraud_rate_pct
FROM pay WHERE is_night_transaction IS NOT NULL GROUP BY is_night_transaction
UNION ALL
SELECT 'new_device_flag' AS breakdown, CAST(new_device_flag AS VARCHAR) AS value, COUNT(*) AS txns,
  100.0::DOUBLE * SUM(is_fraud) / COUNT(*) AS fraud_rate_pct
FROM pay WHERE new_device_flag IS NOT NULL GROUP BY new_device_flag
UNION ALL
SELECT 'user_kyc_status' AS breakdown, CAST(user_kyc_status AS VARCHAR) AS value, COUNT(*) AS txns,
  100.0::DOUBLE * SUM(is_fraud) / COUNT(*) AS fraud_rate_pct
FROM pay WHERE user_kyc_status IS NOT NULL GROUP BY user_kyc_status
UNION ALL
SELECT 'payment_app' AS breakdown, CAST(payment_app AS VARCHAR) AS value, COUNT(*) AS txns,
  100.0::DOUBLE * SUM(is_fraud) / COUNT(*) AS fraud_rate_pct
FROM pay WHERE payment_app IS NOT NULL GROUP BY payment_app
