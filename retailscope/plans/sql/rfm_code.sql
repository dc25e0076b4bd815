-- rfm_code: reference SQL (DuckDB) over the shared clean/customer definitions.
SELECT customer_id, rfm_score, rfm_total FROM customers
