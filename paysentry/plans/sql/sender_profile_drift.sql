-- Reference result of the sender_profile_drift query, in DuckDB SQL over the raw tables.
WITH pay AS (SELECT DISTINCT * FROM payments)
SELECT p.transaction_id, p.user_kyc_status, u.kyc_status, p.user_city_tier, u.city_tier,
  CASE WHEN p.user_kyc_status IS DISTINCT FROM u.kyc_status AND p.user_city_tier IS DISTINCT FROM u.city_tier THEN 'kyc,tier'
       WHEN p.user_kyc_status IS DISTINCT FROM u.kyc_status THEN 'kyc' ELSE 'tier' END AS fields
FROM pay p JOIN payers u ON p.user_id = u.user_id
WHERE p.user_kyc_status IS DISTINCT FROM u.kyc_status OR p.user_city_tier IS DISTINCT FROM u.city_tier
