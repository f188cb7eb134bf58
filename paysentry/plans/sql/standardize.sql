-- Reference result of the standardize query, in DuckDB SQL over the raw tables.
WITH pay AS (SELECT DISTINCT * FROM payments),
r AS (SELECT p.*, u.is_high_risk_user AS hr_user FROM pay p JOIN payers u ON p.user_id = u.user_id),
x AS (SELECT COALESCE(CAST(r.amount AS DOUBLE), 0.0) AS amount, COALESCE(CAST(r.hour_of_day AS DOUBLE), 0.0) AS hour_of_day, COALESCE(CAST(r.is_weekend AS DOUBLE), 0.0) AS is_weekend, COALESCE(CAST(r.is_night_transaction AS DOUBLE), 0.0) AS is_night_transaction, COALESCE(CAST(r.new_device_flag AS DOUBLE), 0.0) AS new_device_flag, COALESCE(CAST(r.ip_location_mismatch AS DOUBLE), 0.0) AS ip_location_mismatch, COALESCE(CAST(r.failed_attempts_last_24h AS DOUBLE), 0.0) AS failed_attempts_last_24h, COALESCE(CAST(r.transaction_velocity AS DOUBLE), 0.0) AS transaction_velocity, COALESCE(CAST(r.amount_deviation_score AS DOUBLE), 0.0) AS amount_deviation_score, COALESCE(CAST(r.user_loyalty_score AS DOUBLE), 0.0) AS user_loyalty_score, COALESCE(r.amount / (r.user_avg_txn_value + 1), 0.0) AS amount_ratio, COALESCE(CAST(r.hr_user AS DOUBLE), 0.0) AS is_high_risk_user, CASE WHEN r.user_kyc_status = 'Verified' THEN 1.0 ELSE 0.0 END AS kyc_Verified FROM r)
SELECT 'amount' AS feature, 1 AS position, AVG(amount) AS center, CASE WHEN stddev_pop(amount) = 0 OR stddev_pop(amount) IS NULL THEN 1.0 ELSE stddev_pop(amount) END AS spread FROM x
UNION ALL
SELECT 'hour_of_day' AS feature, 2 AS position, AVG(hour_of_day) AS center, CASE WHEN stddev_pop(hour_of_day) = 0 OR stddev_pop(hour_of_day) IS NULL THEN 1.0 ELSE stddev_pop(hour_of_day) END AS spread FROM x
UNION ALL
SELECT 'is_weekend' AS feature, 3 AS position, AVG(is_weekend) AS center, CASE WHEN stddev_pop(is_weekend) = 0 OR stddev_pop(is_weekend) IS NULL THEN 1.0 ELSE stddev_pop(is_weekend) END AS spread FROM x
UNION ALL
SELECT 'is_night_transaction' AS feature, 4 AS position, AVG(is_night_transaction) AS center, CASE WHEN stddev_pop(is_night_transaction) = 0 OR stddev_pop(is_night_transaction) IS NULL THEN 1.0 ELSE stddev_pop(is_night_transaction) END AS spread FROM x
UNION ALL
SELECT 'new_device_flag' AS feature, 5 AS position, AVG(new_device_flag) AS center, CASE WHEN stddev_pop(new_device_flag) = 0 OR stddev_pop(new_device_flag) IS NULL THEN 1.0 ELSE stddev_pop(new_device_flag) END AS spread FROM x
UNION ALL
SELECT 'ip_location_mismatch' AS feature, 6 AS position, AVG(ip_location_mismatch) AS center, CASE WHEN stddev_pop(ip_location_mismatch) = 0 OR stddev_pop(ip_location_mismatch) IS NULL THEN 1.0 ELSE stddev_pop(ip_location_mismatch) END AS spread FROM x
UNION ALL
SELECT 'failed_attempts_last_24h' AS feature, 7 AS position, AVG(failed_attempts_last_24h) AS center, CASE WHEN stddev_pop(failed_attempts_last_24h) = 0 OR stddev_pop(failed_attempts_last_24h) IS NULL THEN 1.0 ELSE stddev_pop(failed_attempts_last_24h) END AS spread FROM x
UNION ALL
SELECT 'transaction_velocity' AS feature, 8 AS position, AVG(transaction_velocity) AS center, CASE WHEN stddev_pop(transaction_velocity) = 0 OR stddev_pop(transaction_velocity) IS NULL THEN 1.0 ELSE stddev_pop(transaction_velocity) END AS spread FROM x
UNION ALL
SELECT 'amount_deviation_score' AS feature, 9 AS position, AVG(amount_deviation_score) AS center, CASE WHEN stddev_pop(amount_deviation_score) = 0 OR stddev_pop(amount_deviation_score) IS NULL THEN 1.0 ELSE stddev_pop(amount_deviation_score) END AS spread FROM x
UNION ALL
SELECT 'user_loyalty_score' AS feature, 10 AS position, AVG(user_loyalty_score) AS center, CASE WHEN stddev_pop(user_loyalty_score) = 0 OR stddev_pop(user_loyalty_score) IS NULL THEN 1.0 ELSE stddev_pop(user_loyalty_score) END AS spread FROM x
UNION ALL
SELECT 'amount_ratio' AS feature, 11 AS position, AVG(amount_ratio) AS center, CASE WHEN stddev_pop(amount_ratio) = 0 OR stddev_pop(amount_ratio) IS NULL THEN 1.0 ELSE stddev_pop(amount_ratio) END AS spread FROM x
UNION ALL
SELECT 'is_high_risk_user' AS feature, 12 AS position, AVG(is_high_risk_user) AS center, CASE WHEN stddev_pop(is_high_risk_user) = 0 OR stddev_pop(is_high_risk_user) IS NULL THEN 1.0 ELSE stddev_pop(is_high_risk_user) END AS spread FROM x
UNION ALL
SELECT 'kyc_Verified' AS feature, 13 AS position, AVG(kyc_Verified) AS center, CASE WHEN stddev_pop(kyc_Verified) = 0 OR stddev_pop(kyc_Verified) IS NULL THEN 1.0 ELSE stddev_pop(kyc_Verified) END AS spread FROM x
