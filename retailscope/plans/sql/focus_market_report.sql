-- focus_market_report: reference SQL (DuckDB) over the shared clean/customer definitions.
, pairs AS (SELECT DISTINCT country AS market, customer_id FROM clean WHERE country IS NOT NULL),
k AS (SELECT p.market, count(*) AS customers, sum(c.monetary) AS revenue, avg(c.monetary) AS mean_spend,
    quantile_cont(c.clv, 0.5) AS median_clv FROM pairs p JOIN customers c ON c.customer_id = p.customer_id GROUP BY p.market),
cv AS (SELECT country, round_even(round_even(CAST(sum(amount) AS DOUBLE) * 100, 0) / 100 / count(DISTINCT customer_id) * 100, 0) / 100 AS rpc
  FROM clean WHERE country IS NOT NULL GROUP BY country),
rk AS (SELECT country, rpc, CAST(row_number() OVER (ORDER BY rpc DESC, country) AS INT) AS rpc_rank FROM cv)
SELECT f.market, coalesce(k.customers, 0) AS customers, coalesce(k.revenue, 0.0) AS revenue, k.mean_spend, k.median_clv,
  rk.rpc, rk.rpc_rank, rk.rpc / b.rpc AS baseline_ratio
FROM focus_markets f LEFT JOIN k ON k.market = f.market LEFT JOIN rk ON rk.country = f.market
LEFT JOIN rk b ON b.country = f.baseline
