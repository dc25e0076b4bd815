-- customer_listing: reference SQL (DuckDB) over the shared clean/customer definitions.
SELECT customer_id, country, recency, frequency, monetary, rfm_score, segment, clv_tier,
  row_number() OVER (ORDER BY monetary DESC, customer_id) AS position FROM customers
