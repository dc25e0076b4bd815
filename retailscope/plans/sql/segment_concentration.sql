-- segment_concentration: reference SQL (DuckDB) over the shared clean/customer definitions.
SELECT 'Champions' AS segment,
  100.0 * count(*) FILTER (WHERE segment = 'Champions') / nullif(count(*), 0) AS customer_pct,
  coalesce(sum(monetary) FILTER (WHERE segment = 'Champions'), 0.0) AS segment_revenue,
  100.0 * coalesce(sum(monetary) FILTER (WHERE segment = 'Champions'), 0.0) / nullif(sum(monetary), 0) AS revenue_pct
FROM customers
