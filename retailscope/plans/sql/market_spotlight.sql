-- market_spotlight: reference SQL (DuckDB) over the shared clean/customer definitions.
SELECT 'Germany' AS market, count(*) FILTER (WHERE country = 'Germany') AS lines,
  count(DISTINCT customer_id) FILTER (WHERE country = 'Germany') AS customers,
  coalesce(CAST(sum(amount) FILTER (WHERE country = 'Germany') AS DOUBLE), 0.0) AS revenue,
  coalesce(100.0 * CAST(sum(amount) FILTER (WHERE country = 'Germany') AS DOUBLE) / CAST(sum(amount) AS DOUBLE), 0.0) AS revenue_pct
FROM clean
