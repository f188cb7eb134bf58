-- Reference result of the recurring_and_frequency query, in DuckDB SQL over the raw tables.
WITH pay AS (SELECT DISTINCT * FROM payments)
SELECT transaction_id,
  CAST(CASE WHEN transaction_type IN ('Bill Payment', 'Subscription', 'EMI') THEN 1 ELSE 0 END AS INTEGER) AS recurring_payment_flag,
  CASE WHEN user_avg_monthly_txn / 50.0 > 1 THEN 1.0 ELSE user_avg_monthly_txn / 50.0 END AS transaction_frequency_score
FROM pay
