-- customer_clv: reference SQL (DuckDB) over the shared clean/customer definitions.
SELECT customer_id, clv FROM customers
