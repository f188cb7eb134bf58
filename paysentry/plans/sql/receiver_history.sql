-- Reference result of the receiver_history query, in DuckDB SQL over the raw tables.
WITH pay AS (SELECT DISTINCT transaction_id, receiver_type, receiver_id, user_id, timestamp, is_fraud FROM payments)
SELECT p.transaction_id, count(e.transaction_id) AS received_before, count(*) FILTER (e.is_fraud = 1) AS frauds_before,
  count(DISTINCT e.user_id) AS senders_before, count(*) FILTER (e.user_id = p.user_id) AS paid_before
FROM pay p LEFT JOIN pay e ON e.receiver_type = p.receiver_type AND e.receiver_id = p.receiver_id AND e.timestamp < p.timestamp
GROUP BY p.transaction_id
