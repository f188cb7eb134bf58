-- Reference result of the timestamp_parts query, in DuckDB SQL over the raw tables.
WITH pay AS (SELECT DISTINCT * FROM payments)
SELECT transaction_id, CAST(timestamp AS DATE) AS date, CAST(hour(timestamp) AS INTEGER) AS hour_of_day,
  dayname(timestamp) AS day_of_week,
  CAST(CASE WHEN isodow(timestamp) IN (6, 7) THEN 1 ELSE 0 END AS INTEGER) AS is_weekend,
  CAST(CASE WHEN hour(timestamp) < 6 OR hour(timestamp) >= 22 THEN 1 ELSE 0 END AS INTEGER) AS is_night_transaction
FROM pay
