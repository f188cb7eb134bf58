-- Reference result of the build_star_schema query, in DuckDB SQL over the raw tables.
WITH pay AS (SELECT DISTINCT * FROM payments)
SELECT transaction_id, user_id, receiver_id, strftime(date, '%Y%m%d') AS date_id, amount, hour_of_day,
  is_night_transaction, new_device_flag, ip_location_mismatch, transaction_velocity, amount_deviation_score, is_fraud
FROM pay
