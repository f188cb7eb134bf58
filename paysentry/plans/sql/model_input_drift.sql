-- Reference result of the model_input_drift query, in DuckDB SQL over the raw tables.
WITH features AS (
  SELECT CAST(date_trunc('month', p.date) AS DATE) AS month_start, CAST(amount AS DOUBLE) AS amount,
    CAST(hour_of_day AS DOUBLE) AS hour_of_day, CAST(is_weekend AS DOUBLE) AS is_weekend, CAST(is_night_transaction AS DOUBLE) AS is_night_transaction,
    CAST(new_device_flag AS DOUBLE) AS new_device_flag, CAST(ip_location_mismatch AS DOUBLE) AS ip_location_mismatch,
    CAST(failed_attempts_last_24h AS DOUBLE) AS failed_attempts_last_24h, CAST(transaction_velocity AS DOUBLE) AS transaction_velocity,
    amount_deviation_score, p.user_loyalty_score, amount / (user_avg_txn_value + 1) AS amount_ratio, CAST(is_high_risk_user AS DOUBLE) AS is_high_risk_user,
    CASE WHEN user_kyc_status = 'Verified' THEN 1.0::DOUBLE WHEN user_kyc_status IS NOT NULL THEN 0.0::DOUBLE END AS "kyc_Verified"
  FROM (SELECT DISTINCT * FROM payments) p JOIN payers u ON p.user_id = u.user_id),
long AS (SELECT * FROM features UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS(* EXCLUDE (month_start)))))
SELECT month_start, feature, count(*) AS txns, count(*) - count(x) AS missing, avg(COALESCE(x, 0)) AS mean_value,
  CASE WHEN any_value(spread) <> 0 THEN (avg(COALESCE(x, 0)) - any_value(center)) / any_value(spread) END AS shift
FROM long JOIN risk_model USING (feature) GROUP BY month_start, feature
