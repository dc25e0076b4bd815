-- clv_tier_counts: reference SQL (DuckDB) over the shared clean/customer definitions.
SELECT t.clv_tier, CAST(t.o AS INT) AS tier_order,
  count(c.customer_id) AS global_customers, count(c.customer_id) FILTER (WHERE c.in_market) AS market_customers
FROM (VALUES ('Bronze', 1), ('Silver', 2), ('Gold', 3), ('Platinum', 4)) t(clv_tier, o)
LEFT JOIN flagged c ON c.clv_tier = t.clv_tier GROUP BY t.clv_tier, t.o
