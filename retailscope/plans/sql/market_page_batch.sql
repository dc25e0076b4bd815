-- market_page_batch: reference SQL (DuckDB) over the shared clean/customer definitions.
, pairs AS (SELECT DISTINCT country AS market, customer_id FROM clean WHERE country IS NOT NULL),
k AS (SELECT p.market, count(*) AS customers, sum(c.monetary) AS revenue, avg(c.monetary) AS mean_spend,
    count(*) FILTER (WHERE c.segment = 'Champions') AS champions, quantile_cont(c.clv, 0.5) AS median_clv
  FROM pairs p JOIN customers c ON c.customer_id = p.customer_id GROUP BY p.market),
req AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_id) AS rq_ FROM view_requests) WHERE rq_ = 1)
SELECT r.request_id, r.market, coalesce(k.customers, 0) AS customers, coalesce(k.revenue, 0.0) AS revenue, k.mean_spend,
  k.mean_spend - (SELECT avg(monetary) FROM customers) AS spend_gap, coalesce(k.champions, 0) AS champions,
  100.0 * k.champions / k.customers AS champions_pct, k.median_clv
FROM req r LEFT JOIN k ON k.market = r.market WHERE r.page = 'market' AND r.market IS NOT NULL
