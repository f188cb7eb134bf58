-- Reference result of the fraud_rings query, in DuckDB SQL over the raw tables.
WITH RECURSIVE links AS (
  SELECT user_id AS a, receiver_id AS b, amount FROM (SELECT DISTINCT * FROM payments) WHERE receiver_type = 'User' AND is_fraud = 1),
sides AS (SELECT a, b FROM links UNION SELECT b, a FROM links UNION SELECT a, a FROM links UNION SELECT b, b FROM links),
reach AS (SELECT a, b FROM sides UNION SELECT r.a, s.b FROM reach r JOIN sides s ON r.b = s.a),
rings AS (SELECT a AS user_id, min(b) AS ring_id FROM reach GROUP BY a),
sizes AS (SELECT ring_id, count(*) AS ring_users FROM rings GROUP BY ring_id),
sums AS (SELECT ring_id, count(*) AS ring_payments, CAST(sum(CAST(amount AS DECIMAL(20, 2))) AS DOUBLE) AS ring_amount
  FROM links JOIN rings ON links.a = rings.user_id GROUP BY ring_id)
SELECT user_id, ring_id, ring_users, ring_payments, ring_amount FROM rings JOIN sizes USING (ring_id) JOIN sums USING (ring_id)
