-- Reference result of the load_warehouse query, in DuckDB SQL over the raw tables.
SELECT 'payments' AS table_name, COUNT(*) AS row_count, 30 AS column_count FROM payments
UNION ALL SELECT 'payers', COUNT(*), 13 FROM payers
UNION ALL SELECT 'merchants', COUNT(*), 9 FROM merchants
