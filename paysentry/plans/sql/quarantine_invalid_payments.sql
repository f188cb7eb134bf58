-- Reference result of the quarantine_invalid_payments query, in DuckDB SQL over the raw tables.
WITH pay AS (SELECT DISTINCT * FROM payments),
c AS (
  SELECT p.transaction_id,
    CASE WHEN u.user_id IS NULL THEN 'unknown_sender'
         WHEN p.receiver_type = 'Merchant' AND m.merchant_id IS NULL THEN 'unknown_merchant'
         WHEN p.amount <= 0 OR p.amount > 100000 THEN 'amount_range' END AS reason
  FROM pay p LEFT JOIN payers u ON p.user_id = u.user_id LEFT JOIN merchants m ON p.receiver_id = m.merchant_id
)
SELECT transaction_id, reason FROM c WHERE reason IS NOT NULL
