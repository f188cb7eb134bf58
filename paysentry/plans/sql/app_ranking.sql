-- Reference result of the app_ranking query, in DuckDB SQL over the raw tables.
WITH pay AS (SELECT DISTINCT * FROM payments),
r AS (SELECT payment_app, COUNT(*) AS txns, 100.0::DOUBLE * SUM(is_fraud) / COUNT(*) AS fraud_rate_pct
      FROM pay WHERE payment_app IS NOT NULL GROUP BY payment_app)
SELECT payment_app, txns, fraud_rate_pct,
  CAST(ROW_NUMBER() OVER (ORDER BY fraud_rate_pct DESC, payment_app) AS INTEGER) AS rank
FROM r ORDER BY rank
