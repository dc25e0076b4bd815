-- clv_kpis: reference SQL (DuckDB) over the shared clean/customer definitions.
SELECT avg(clv) AS global_avg_clv, avg(clv) FILTER (WHERE in_market) AS market_avg_clv,
  count(*) FILTER (WHERE clv_tier = 'Platinum') AS platinum, max(clv) AS max_clv FROM flagged
