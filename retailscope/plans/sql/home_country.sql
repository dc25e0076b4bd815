-- home_country: reference SQL (DuckDB) over the shared clean/customer definitions.
SELECT customer_id, country FROM customers
