-- Reference result of the fraud_by_weekday query, in DuckDB SQL over the raw tables.
WITH pay AS (SELECT DISTINCT * FROM payments)
SELECT CAST(isodow(date) AS INTEGER) AS weekday_no, dayname(date) AS day_of_week, COUNT(*) AS txns,
  CAST(SUM(is_fraud) AS BIGINT) AS fraud_txns, 100.0::DOUBLE * SUM(is_fraud) / COUNT(*) AS fraud_rate_pct
FROM pay WHERE date IS NOT NULL GROUP BY 1, 2 ORDER BY 1
