-- Reference result of the amount_deviation query, in DuckDB SQL over the raw tables.
WITH pay AS (SELECT DISTINCT * FROM payments)
SELECT transaction_id, CASE WHEN ABS(amount - user_avg_txn_value) / NULLIF(user_avg_txn_value + 1, 0) > 10 THEN 10.0 ELSE ABS(amount - user_avg_txn_value) / NULLIF(user_avg_txn_value + 1, 0) END AS deviation FROM pay
