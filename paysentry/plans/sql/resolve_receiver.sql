-- Reference result of the resolve_receiver query, in DuckDB SQL over the raw tables.
WITH pay AS (SELECT DISTINCT * FROM payments)
SELECT p.transaction_id, p.receiver_type, p.receiver_id,
  CASE WHEN p.receiver_type = 'Merchant' THEN m.merchant_name END AS receiver_name,
  CASE WHEN p.receiver_type = 'Merchant' THEN m.merchant_category END AS receiver_category,
  CASE WHEN p.receiver_type = 'Merchant' THEN m.city_tier WHEN p.receiver_type = 'User' THEN u.city_tier END AS receiver_city_tier,
  CASE WHEN p.receiver_type = 'Merchant' THEN m.merchant_id IS NOT NULL
       WHEN p.receiver_type = 'User' THEN u.user_id IS NOT NULL ELSE FALSE END AS found
FROM pay p
LEFT JOIN merchants m ON p.receiver_type = 'Merchant' AND p.receiver_id = m.merchant_id
LEFT JOIN payers u ON p.receiver_type = 'User' AND p.receiver_id = u.user_id
