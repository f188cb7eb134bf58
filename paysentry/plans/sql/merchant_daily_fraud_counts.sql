-- Reference result of the merchant_daily_fraud_counts query, in DuckDB SQL over the raw tables.
WITH pay AS (SELECT DISTINCT * FROM payments),
daily AS (
  SELECT receiver_id, date, COUNT(*) AS txns, COALESCE(SUM(is_fraud), 0) AS frauds
  FROM pay
  WHERE receiver_id IS NOT NULL AND date IS NOT NULL
    AND receiver_id IN (SELECT merchant_id FROM merchants)
  GROUP BY receiver_id, date
),
based AS (
  SELECT receiver_id, date, txns, frauds,
    COALESCE(SUM(txns) OVER w, 0) AS baseline_txns,
    COALESCE(SUM(frauds) OVER w, 0) AS baseline_frauds
  FROM daily
  WINDOW w AS (PARTITION BY receiver_id ORDER BY date - DATE '1970-01-01'
               RANGE BETWEEN 7 PRECEDING AND 1 PRECEDING)
)
SELECT receiver_id AS merchant_id, date, CAST(txns AS BIGINT) AS txns, CAST(frauds AS BIGINT) AS frauds,
  ROUND(100.0 * frauds / txns, 2) AS fraud_rate_pct,
  CAST(baseline_txns AS BIGINT) AS baseline_txns, CAST(baseline_frauds AS BIGINT) AS baseline_frauds,
  CASE WHEN baseline_txns > 0 THEN ROUND(100.0 * baseline_frauds / baseline_txns, 2) END AS baseline_rate_pct,
  frauds >= 3 AND (baseline_txns = 0 OR CAST(frauds AS DOUBLE) * baseline_txns > 2.0 * baseline_frauds * txns) AS alert
FROM based
