-- Reference result of the follow_stolen_money query, in DuckDB SQL over the raw tables.
WITH RECURSIVE pay AS (
  SELECT DISTINCT transaction_id, user_id, receiver_id, receiver_type, amount, timestamp, is_fraud FROM payments WHERE status = 'Success'),
links AS (
  SELECT p.transaction_id AS source_id, q.transaction_id FROM pay p JOIN pay q
  ON p.receiver_type = 'User' AND q.user_id = p.receiver_id AND q.timestamp > p.timestamp AND q.timestamp <= p.timestamp + INTERVAL 168 HOUR),
walks AS (
  SELECT transaction_id, 0 AS step FROM pay WHERE is_fraud = 1 AND receiver_type = 'User'
  UNION SELECT l.transaction_id, step + 1 FROM walks w JOIN links l ON l.source_id = w.transaction_id),
steps AS (SELECT transaction_id, CAST(min(step) AS INTEGER) AS step FROM walks GROUP BY transaction_id),
sources AS (
  SELECT s.transaction_id, min(l.source_id) AS source_id FROM steps s JOIN links l USING (transaction_id)
  JOIN steps b ON b.transaction_id = l.source_id AND b.step = s.step - 1 GROUP BY s.transaction_id)
SELECT transaction_id, user_id, receiver_id, receiver_type, amount, timestamp, step, source_id
FROM steps JOIN pay USING (transaction_id) LEFT JOIN sources USING (transaction_id)
