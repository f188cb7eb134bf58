-- Reference result of the dim_date query, in DuckDB SQL over the raw tables.
SELECT DISTINCT date AS full_date, strftime(date, '%Y%m%d') AS date_id, dayname(date) AS day_of_week,
  monthname(date) AS month, CAST(quarter(date) AS INTEGER) AS quarter,
  CAST(CASE WHEN isodow(date) IN (6, 7) THEN 1 ELSE 0 END AS INTEGER) AS is_weekend
FROM payments WHERE date IS NOT NULL
