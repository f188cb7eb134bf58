-- Reference result of the dim_users query, in DuckDB SQL over the raw tables.
SELECT * FROM payers
