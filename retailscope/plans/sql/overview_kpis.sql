-- overview_kpis: reference SQL (DuckDB) over the shared clean/customer definitions.
SELECT count(*) AS customers, coalesce(sum(monetary), 0.0) AS revenue, avg(monetary) AS mean_spend,
  count(*) FILTER (WHERE segment = 'Champions') AS champions,
  100.0 * count(*) FILTER (WHERE segment = 'Champions') / nullif(count(*), 0) AS champions_pct,
  count(*) FILTER (WHERE segment = 'At Risk') AS at_risk,
  100.0 * count(*) FILTER (WHERE segment = 'At Risk') / nullif(count(*), 0) AS at_risk_pct
FROM customers
