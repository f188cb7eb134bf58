-- Reference result of the class_weights query, in DuckDB SQL over the raw tables.
WITH pay AS (SELECT DISTINCT * FROM payments),
r AS (SELECT p.* FROM pay p JOIN payers u ON p.user_id = u.user_id),
c AS (SELECT is_fraud, COUNT(*) AS rows FROM r GROUP BY is_fraud)
SELECT is_fraud, rows, CAST(SUM(rows) OVER () AS DOUBLE) / (2.0 * rows) AS weight FROM c
