-- Reference result of the dim_merchants query, in DuckDB SQL over the raw tables.
SELECT * FROM merchants
