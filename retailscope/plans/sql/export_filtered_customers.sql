-- export_filtered_customers: reference SQL (DuckDB) over the shared clean/customer definitions.
SELECT customer_id, country, recency, frequency, monetary, rfm_score, segment, clv_tier FROM customers
