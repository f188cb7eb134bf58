-- Reference result of the amount_box_stats query, in DuckDB SQL over the raw tables.
WITH pay AS (SELECT DISTINCT * FROM payments),
q AS (
  SELECT is_fraud, quantile_cont(amount, 0.25) AS q1, quantile_cont(amount, 0.5) AS median,
    quantile_cont(amount, 0.75) AS q3
  FROM pay WHERE amount IS NOT NULL GROUP BY is_fraud
),
b AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT b.is_fraud, b.q1, b.median, b.q3,
  MIN(p.amount) FILTER (WHERE p.amount >= b.lo) AS lower_whisker,
  MAX(p.amount) FILTER (WHERE p.amount <= b.hi) AS upper_whisker,
  COUNT(*) FILTER (WHERE p.amount < b.lo OR p.amount > b.hi) AS outliers
FROM pay p JOIN b ON p.is_fraud = b.is_fraud
WHERE p.amount IS NOT NULL
GROUP BY b.is_fraud, b.q1, b.median, b.q3
