-- top_customers: reference SQL (DuckDB) over the shared clean/customer definitions.
SELECT CAST(row_number() OVER (ORDER BY clv DESC, customer_id) AS INT) AS rank, customer_id, country, recency,
  frequency, monetary, clv, clv_tier, segment FROM customers ORDER BY clv DESC, customer_id LIMIT 20
