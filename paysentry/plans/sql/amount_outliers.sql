-- Reference result of the amount_outliers query, in DuckDB SQL over the raw tables.
WITH pay AS (SELECT DISTINCT * FROM payments),
q AS (
  SELECT is_fraud, quantile_cont(amount, 0.25) AS q1, quantile_cont(amount, 0.75) AS q3
  FROM pay WHERE amount IS NOT NULL GROUP BY is_fraud
),
b AS (SELECT is_fraud, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT p.transaction_id, p.is_fraud, p.amount, b.lo AS lower_fence, b.hi AS upper_fence
FROM pay p JOIN b ON p.is_fraud = b.is_fraud
WHERE p.amount < b.lo OR p.amount > b.hi
