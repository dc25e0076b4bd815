-- build_customer_table: reference SQL (DuckDB) over the shared clean/customer definitions.
SELECT * FROM customers
