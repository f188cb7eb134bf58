-- Reference result of the feature_matrix query, in DuckDB SQL over the raw tables.
WITH pay AS (SELECT DISTINCT * FROM payments)
SELECT r.transaction_id, COALESCE(CAST(r.amount AS DOUBLE), 0.0) AS amount, COALESCE(CAST(r.hour_of_day AS DOUBLE), 0.0) AS hour_of_day, COALESCE(CAST(r.is_weekend AS DOUBLE), 0.0) AS is_weekend, COALESCE(CAST(r.is_night_transaction AS DOUBLE), 0.0) AS is_night_transaction, COALESCE(CAST(r.new_device_flag AS DOUBLE), 0.0) AS new_device_flag, COALESCE(CAST(r.ip_location_mismatch AS DOUBLE), 0.0) AS ip_location_mismatch, COALESCE(CAST(r.failed_attempts_last_24h AS DOUBLE), 0.0) AS failed_attempts_last_24h, COALESCE(CAST(r.transaction_velocity AS DOUBLE), 0.0) AS transaction_velocity, COALESCE(CAST(r.amount_deviation_score AS DOUBLE), 0.0) AS amount_deviation_score, COALESCE(CAST(r.user_loyalty_score AS DOUBLE), 0.0) AS user_loyalty_score, COALESCE(r.amount / (r.user_avg_txn_value + 1), 0.0) AS amount_ratio, COALESCE(CAST(u.is_high_risk_user AS DOUBLE), 0.0) AS is_high_risk_user, CASE WHEN r.user_kyc_status = 'Verified' THEN 1.0 ELSE 0.0 END AS kyc_Verified, r.is_fraud
FROM pay r JOIN payers u ON r.user_id = u.user_id
