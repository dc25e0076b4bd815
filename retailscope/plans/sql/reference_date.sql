-- reference_date: reference SQL (DuckDB) over the shared clean/customer definitions.
SELECT last_ts, reference_ts FROM ref
