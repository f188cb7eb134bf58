-- Reference result of the apply_label_updates query, in DuckDB SQL over the raw tables.
WITH pay AS (SELECT DISTINCT * FROM payments)
SELECT p.transaction_id, COALESCE(l.is_fraud, p.is_fraud) AS is_fraud,
  CASE WHEN l.transaction_id IS NOT NULL THEN 'fraud_labels' ELSE 'payments' END AS label_source
FROM pay p LEFT JOIN fraud_labels l ON p.transaction_id = l.transaction_id
