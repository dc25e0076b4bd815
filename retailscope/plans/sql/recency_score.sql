-- recency_score: reference SQL (DuckDB) over the shared clean/customer definitions.
SELECT customer_id, recency, r_score FROM customers
