-- Reference result of the dedupe_payments query, in DuckDB SQL over the raw tables.
SELECT DISTINCT * FROM payments
