-- segment_revenue: reference SQL (DuckDB) over the shared clean/customer definitions.
SELECT segment, round_even(sum(monetary) * 100, 0) / 100 AS revenue,
  round_even(avg(monetary) * 100, 0) / 100 AS avg_revenue, count(*) AS customers,
  100.0 * sum(monetary) / (SELECT sum(monetary) FROM customers) AS revenue_pct
FROM customers GROUP BY segment
