-- rfm_metrics: reference SQL (DuckDB) over the shared clean/customer definitions.
SELECT customer_id, recency, frequency, monetary FROM rfm
