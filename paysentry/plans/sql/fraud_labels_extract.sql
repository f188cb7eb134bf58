-- Reference result of the fraud_labels_extract query, in DuckDB SQL over the raw tables.
WITH pay AS (SELECT DISTINCT * FROM payments)
SELECT transaction_id, user_id, receiver_id, amount, timestamp, is_fraud, new_device_flag, ip_location_mismatch,
  failed_attempts_last_24h, transaction_velocity, amount_deviation_score FROM pay
