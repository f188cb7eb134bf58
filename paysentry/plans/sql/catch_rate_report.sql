-- Reference result of the catch_rate_report query, in DuckDB SQL over the raw tables.
WITH pay AS (SELECT DISTINCT * FROM payments),
mdl AS (
  SELECT
    MAX(CASE WHEN feature = 'intercept' THEN coefficient END) AS b0,
    MAX(CASE WHEN feature = 'amount' THEN center END) AS c_amount, MAX(CASE WHEN feature = 'amount' THEN spread END) AS s_amount, MAX(CASE WHEN feature = 'amount' THEN coefficient END) AS k_amount, MAX(CASE WHEN feature = 'amount' THEN position END) AS o_amount, COALESCE(MAX(CASE WHEN feature = 'amount' THEN reason_phrase END), 'amount') AS r_amount,
    MAX(CASE WHEN feature = 'hour_of_day' THEN center END) AS c_hour_of_day, MAX(CASE WHEN feature = 'hour_of_day' THEN spread END) AS s_hour_of_day, MAX(CASE WHEN feature = 'hour_of_day' THEN coefficient END) AS k_hour_of_day, MAX(CASE WHEN feature = 'hour_of_day' THEN position END) AS o_hour_of_day, COALESCE(MAX(CASE WHEN feature = 'hour_of_day' THEN reason_phrase END), 'hour_of_day') AS r_hour_of_day,
    MAX(CASE WHEN feature = 'is_weekend' THEN center END) AS c_is_weekend, MAX(CASE WHEN feature = 'is_weekend' THEN spread END) AS s_is_weekend, MAX(CASE WHEN feature = 'is_weekend' THEN coefficient END) AS k_is_weekend, MAX(CASE WHEN feature = 'is_weekend' THEN position END) AS o_is_weekend, COALESCE(MAX(CASE WHEN feature = 'is_weekend' THEN reason_phrase END), 'is_weekend') AS r_is_weekend,
    MAX(CASE WHEN feature = 'is_night_transaction' THEN center END) AS c_is_night_transaction, MAX(CASE WHEN feature = 'is_night_transaction' THEN spread END) AS s_is_night_transaction, MAX(CASE WHEN feature = 'is_night_transaction' THEN coefficient END) AS k_is_night_transaction, MAX(CASE WHEN feature = 'is_night_transaction' THEN position END) AS o_is_night_transaction, COALESCE(MAX(CASE WHEN feature = 'is_night_transaction' THEN reason_phrase END), 'is_night_transaction') AS r_is_night_transaction,
    MAX(CASE WHEN feature = 'new_device_flag' THEN center END) AS c_new_device_flag, MAX(CASE WHEN feature = 'new_device_flag' THEN spread END) AS s_new_device_flag, MAX(CASE WHEN feature = 'new_device_flag' THEN coefficient END) AS k_new_device_flag, MAX(CASE WHEN feature = 'new_device_flag' THEN position END) AS o_new_device_flag, COALESCE(MAX(CASE WHEN feature = 'new_device_flag' THEN reason_phrase END), 'new_device_flag') AS r_new_device_flag,
    MAX(CASE WHEN feature = 'ip_location_mismatch' THEN center END) AS c_ip_location_mismatch, MAX(CASE WHEN feature = 'ip_location_mismatch' THEN spread END) AS s_ip_location_mismatch, MAX(CASE WHEN feature = 'ip_location_mismatch' THEN coefficient END) AS k_ip_location_mismatch, MAX(CASE WHEN feature = 'ip_location_mismatch' THEN position END) AS o_ip_location_mismatch, COALESCE(MAX(CASE WHEN feature = 'ip_location_mismatch' THEN reason_phrase END), 'ip_location_mismatch') AS r_ip_location_mismatch,
    MAX(CASE WHEN feature = 'failed_attempts_last_24h' THEN center END) AS c_failed_attempts_last_24h, MAX(CASE WHEN feature = 'failed_attempts_last_24h' THEN spread END) AS s_failed_attempts_last_24h, MAX(CASE WHEN feature = 'failed_attempts_last_24h' THEN coefficient END) AS k_failed_attempts_last_24h, MAX(CASE WHEN feature = 'failed_attempts_last_24h' THEN position END) AS o_failed_attempts_last_24h, COALESCE(MAX(CASE WHEN feature = 'failed_attempts_last_24h' THEN reason_phrase END), 'failed_attempts_last_24h') AS r_failed_attempts_last_24h,
    MAX(CASE WHEN feature = 'transaction_velocity' THEN center END) AS c_transaction_velocity, MAX(CASE WHEN feature = 'transaction_velocity' THEN spread END) AS s_transaction_velocity, MAX(CASE WHEN feature = 'transaction_velocity' THEN coefficient END) AS k_transaction_velocity, MAX(CASE WHEN feature = 'transaction_velocity' THEN position END) AS o_transaction_velocity, COALESCE(MAX(CASE WHEN feature = 'transaction_velocity' THEN reason_phrase END), 'transaction_velocity') AS r_transaction_velocity,
    MAX(CASE WHEN feature = 'amount_deviation_score' THEN center END) AS c_amount_deviation_score, MAX(CASE WHEN feature = 'amount_deviation_score' THEN spread END) AS s_amount_deviation_score, MAX(CASE WHEN feature = 'amount_deviation_score' THEN coefficient END) AS k_amount_deviation_score, MAX(CASE WHEN feature = 'amount_deviation_score' THEN position END) AS o_amount_deviation_score, COALESCE(MAX(CASE WHEN feature = 'amount_deviation_score' THEN reason_phrase END), 'amount_deviation_score') AS r_amount_deviation_score,
    MAX(CASE WHEN feature = 'user_loyalty_score' THEN center END) AS c_user_loyalty_score, MAX(CASE WHEN feature = 'user_loyalty_score' THEN spread END) AS s_user_loyalty_score, MAX(CASE WHEN feature = 'user_loyalty_score' THEN coefficient END) AS k_user_loyalty_score, MAX(CASE WHEN feature = 'user_loyalty_score' THEN position END) AS o_user_loyalty_score, COALESCE(MAX(CASE WHEN feature = 'user_loyalty_score' THEN reason_phrase END), 'user_loyalty_score') AS r_user_loyalty_score,
    MAX(CASE WHEN feature = 'amount_ratio' THEN center END) AS c_amount_ratio, MAX(CASE WHEN feature = 'amount_ratio' THEN spread END) AS s_amount_ratio, MAX(CASE WHEN feature = 'amount_ratio' THEN coefficient END) AS k_amount_ratio, MAX(CASE WHEN feature = 'amount_ratio' THEN position END) AS o_amount_ratio, COALESCE(MAX(CASE WHEN feature = 'amount_ratio' THEN reason_phrase END), 'amount_ratio') AS r_amount_ratio,
    MAX(CASE WHEN feature = 'is_high_risk_user' THEN center END) AS c_is_high_risk_user, MAX(CASE WHEN feature = 'is_high_risk_user' THEN spread END) AS s_is_high_risk_user, MAX(CASE WHEN feature = 'is_high_risk_user' THEN coefficient END) AS k_is_high_risk_user, MAX(CASE WHEN feature = 'is_high_risk_user' THEN position END) AS o_is_high_risk_user, COALESCE(MAX(CASE WHEN feature = 'is_high_risk_user' THEN reason_phrase END), 'is_high_risk_user') AS r_is_high_risk_user,
    MAX(CASE WHEN feature = 'kyc_Verified' THEN center END) AS c_kyc_Verified, MAX(CASE WHEN feature = 'kyc_Verified' THEN spread END) AS s_kyc_Verified, MAX(CASE WHEN feature = 'kyc_Verified' THEN coefficient END) AS k_kyc_Verified, MAX(CASE WHEN feature = 'kyc_Verified' THEN position END) AS o_kyc_Verified, COALESCE(MAX(CASE WHEN feature = 'kyc_Verified' THEN reason_phrase END), 'kyc_Verified') AS r_kyc_Verified
  FROM risk_model
),
base AS (
  SELECT r.*, u.is_high_risk_user AS hr_user FROM pay r JOIN payers u ON r.user_id = u.user_id
),
zed AS (
  SELECT r.*, m.*,
    (COALESCE(CAST(r.amount AS DOUBLE), 0.0) - m.c_amount) / m.s_amount AS z_amount,
    (COALESCE(CAST(r.hour_of_day AS DOUBLE), 0.0) - m.c_hour_of_day) / m.s_hour_of_day AS z_hour_of_day,
    (COALESCE(CAST(r.is_weekend AS DOUBLE), 0.0) - m.c_is_weekend) / m.s_is_weekend AS z_is_weekend,
    (COALESCE(CAST(r.is_night_transaction AS DOUBLE), 0.0) - m.c_is_night_transaction) / m.s_is_night_transaction AS z_is_night_transaction,
    (COALESCE(CAST(r.new_device_flag AS DOUBLE), 0.0) - m.c_new_device_flag) / m.s_new_device_flag AS z_new_device_flag,
    (COALESCE(CAST(r.ip_location_mismatch AS DOUBLE), 0.0) - m.c_ip_location_mismatch) / m.s_ip_location_mismatch AS z_ip_location_mismatch,
    (COALESCE(CAST(r.failed_attempts_last_24h AS DOUBLE), 0.0) - m.c_failed_attempts_last_24h) / m.s_failed_attempts_last_24h AS z_failed_attempts_last_24h,
    (COALESCE(CAST(r.transaction_velocity AS DOUBLE), 0.0) - m.c_transaction_velocity) / m.s_transaction_velocity AS z_transaction_velocity,
    (COALESCE(CAST(r.amount_deviation_score AS DOUBLE), 0.0) - m.c_amount_deviation_score) / m.s_amount_deviation_score AS z_amount_deviation_score,
    (COALESCE(CAST(r.user_loyalty_score AS DOUBLE), 0.0) - m.c_user_loyalty_score) / m.s_user_loyalty_score AS z_user_loyalty_score,
    (COALESCE(r.amount / (r.user_avg_txn_value + 1), 0.0) - m.c_amount_ratio) / m.s_amount_ratio AS z_amount_ratio,
    (COALESCE(CAST(r.hr_user AS DOUBLE), 0.0) - m.c_is_high_risk_user) / m.s_is_high_risk_user AS z_is_high_risk_user,
    (CASE WHEN r.user_kyc_status = 'Verified' THEN 1.0 ELSE 0.0 END - m.c_kyc_Verified) / m.s_kyc_Verified AS z_kyc_Verified
  FROM base r, mdl m
),
contrib AS (
  SELECT *,
    z_amount * k_amount AS q_amount,
    z_hour_of_day * k_hour_of_day AS q_hour_of_day,
    z_is_weekend * k_is_weekend AS q_is_weekend,
    z_is_night_transaction * k_is_night_transaction AS q_is_night_transaction,
    z_new_device_flag * k_new_device_flag AS q_new_device_flag,
    z_ip_location_mismatch * k_ip_location_mismatch AS q_ip_location_mismatch,
    z_failed_attempts_last_24h * k_failed_attempts_last_24h AS q_failed_attempts_last_24h,
    z_transaction_velocity * k_transaction_velocity AS q_transaction_velocity,
    z_amount_deviation_score * k_amount_deviation_score AS q_amount_deviation_score,
    z_user_loyalty_score * k_user_loyalty_score AS q_user_loyalty_score,
    z_amount_ratio * k_amount_ratio AS q_amount_ratio,
    z_is_high_risk_user * k_is_high_risk_user AS q_is_high_risk_user,
    z_kyc_Verified * k_kyc_Verified AS q_kyc_Verified
  FROM zed
),
scored AS (
  SELECT *, 1.0 / (1.0 + exp(-(b0 + q_amount + q_hour_of_day + q_is_weekend + q_is_night_transaction + q_new_device_flag + q_ip_location_mismatch + q_failed_attempts_last_24h + q_transaction_velocity + q_amount_deviation_score + q_user_loyalty_score + q_amount_ratio + q_is_high_risk_user + q_kyc_Verified))) AS p
  FROM contrib
),
cuts AS (
  SELECT UNNEST([1, 3, 5, 10, 20]) AS top_pct, UNNEST(quantile_cont(p, [0.99, 0.97, 0.95, 0.90, 0.80])) AS cutoff
  FROM scored
),
work AS (
  SELECT cuts.top_pct, cuts.cutoff,
    (SELECT COUNT(*) FROM scored WHERE p >= cuts.cutoff) AS flagged,
    (SELECT COUNT(*) FROM scored WHERE p >= cuts.cutoff AND is_fraud = 1) AS caught,
    (SELECT COUNT(*) FROM scored WHERE is_fraud = 1) AS frauds,
    (SELECT COUNT(*) FROM scored) AS n
  FROM cuts
)
SELECT CAST(top_pct AS INTEGER) AS top_pct, CAST(flagged AS BIGINT) AS flagged, CAST(caught AS BIGINT) AS frauds_caught,
  CAST(frauds AS BIGINT) AS total_frauds,
  CASE WHEN frauds > 0 THEN round_even(100.0 * caught / frauds * 10.0, 0) / 10.0 END AS catch_rate_pct
FROM work
