-- clv_tier: reference SQL (DuckDB) over the shared clean/customer definitions.
SELECT customer_id, clv, clv_tier,
  CAST(CASE clv_tier WHEN 'Bronze' THEN 1 WHEN 'Silver' THEN 2 WHEN 'Gold' THEN 3 ELSE 4 END AS INT) AS tier_order
FROM customers
