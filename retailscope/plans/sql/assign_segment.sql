-- assign_segment: reference SQL (DuckDB) over the shared clean/customer definitions.
SELECT customer_id, segment FROM customers
