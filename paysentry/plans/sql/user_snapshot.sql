-- Reference result of the user_snapshot query, in DuckDB SQL over the raw tables.
WITH pay AS (SELECT DISTINCT * FROM payments)
SELECT p.transaction_id, u.city_tier AS user_city_tier, u.kyc_status AS user_kyc_status,
  u.avg_monthly_transactions AS user_avg_monthly_txn, u.avg_transaction_value AS user_avg_txn_value,
  u.user_loyalty_score
FROM pay p LEFT JOIN payers u ON p.user_id = u.user_id
