-- market_kpis: reference SQL (DuckDB) over the shared clean/customer definitions.
SELECT 'Germany' AS market, count(*) FILTER (WHERE in_market) AS customers,
  coalesce(sum(monetary) FILTER (WHERE in_market), 0.0) AS revenue,
  avg(monetary) FILTER (WHERE in_market) AS mean_spend,
  avg(monetary) FILTER (WHERE in_market) - avg(monetary) AS spend_gap,
  count(*) FILTER (WHERE in_market AND segment = 'Champions') AS champions,
  100.0 * count(*) FILTER (WHERE in_market AND segment = 'Champions') / nullif(count(*) FILTER (WHERE in_market), 0) AS champions_pct,
  quantile_cont(clv, 0.5) FILTER (WHERE in_market) AS median_clv
FROM flagged
