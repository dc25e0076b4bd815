-- dashboard_view_batch: reference SQL (DuckDB) over the shared clean/customer definitions.
, req AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_id) AS rq_ FROM view_requests) WHERE rq_ = 1),
sel AS (
  SELECT r.request_id, c.customer_id, c.monetary, c.segment
  FROM req r JOIN customers c ON list_contains(r.segments, c.segment) AND c.monetary >= r.min_monetary
)
SELECT r.request_id, count(s.customer_id) AS customers, coalesce(sum(s.monetary), 0.0) AS revenue,
  avg(s.monetary) AS mean_spend,
  count(s.customer_id) FILTER (WHERE s.segment = 'Champions') AS champions,
  100.0 * count(s.customer_id) FILTER (WHERE s.segment = 'Champions') / nullif(count(s.customer_id), 0) AS champions_pct,
  count(s.customer_id) FILTER (WHERE s.segment = 'At Risk') AS at_risk,
  100.0 * count(s.customer_id) FILTER (WHERE s.segment = 'At Risk') / nullif(count(s.customer_id), 0) AS at_risk_pct
FROM req r LEFT JOIN sel s ON s.request_id = r.request_id GROUP BY r.request_id
