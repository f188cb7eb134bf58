-- Reference result of the transaction_velocity query, in DuckDB SQL over the raw tables.
WITH pay AS (SELECT DISTINCT * FROM payments)
SELECT a.transaction_id, CAST(LEAST(COUNT(b.transaction_id), 4) AS INTEGER) AS velocity
FROM pay a LEFT JOIN pay b ON a.user_id = b.user_id AND b.timestamp >= a.timestamp - INTERVAL 60 MINUTE
  AND b.timestamp < a.timestamp
GROUP BY a.transaction_id
