-- country_market_kpis: reference SQL (DuckDB) over the shared clean/customer definitions.
, pairs AS (SELECT DISTINCT country AS market, customer_id FROM clean WHERE country IS NOT NULL),
j AS (SELECT p.market, c.* FROM pairs p JOIN customers c ON c.customer_id = p.customer_id)
SELECT market, count(*) AS customers, sum(monetary) AS revenue, avg(monetary) AS mean_spend,
  avg(monetary) - (SELECT avg(monetary) FROM customers) AS spend_gap,
  count(*) FILTER (WHERE segment = 'Champions') AS champions,
  100.0 * count(*) FILTER (WHERE segment = 'Champions') / count(*) AS champions_pct,
  quantile_cont(clv, 0.5) AS median_clv
FROM j GROUP BY market
