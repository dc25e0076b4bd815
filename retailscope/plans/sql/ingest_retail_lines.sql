-- ingest_retail_lines: reference SQL (DuckDB) over the shared clean/customer definitions.
SELECT * EXCLUDE (rn_) FROM lines_once
