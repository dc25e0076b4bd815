-- segment_recommendations: reference SQL (DuckDB) over the shared clean/customer definitions.
, a AS (
  SELECT segment, count(*) AS customers, avg(monetary) AS avg_monetary, sum(monetary) AS revenue FROM flagged WHERE in_market GROUP BY segment)
SELECT segment, customers, round_even(10 * (100.0 * customers / sum(customers) OVER ()), 0) / 10 AS customer_pct, avg_monetary, revenue,
  CASE segment WHEN 'Champions' THEN 'Protect' WHEN 'Loyal Customers' THEN 'Retain' WHEN 'New Customers' THEN 'Onboard'
    WHEN 'Potential Loyalists' THEN 'Nurture' WHEN 'Can''t Lose Them' THEN 'CRITICAL' WHEN 'At Risk' THEN 'URGENT'
    WHEN 'About To Sleep' THEN 'Activate' WHEN 'Hibernating' THEN 'Re-engage' WHEN 'Needs Attention' THEN 'Monitor' END AS action,
  CAST(CASE segment WHEN 'At Risk' THEN round_even(0.25 * customers, 0) WHEN 'New Customers' THEN round_even(0.30 * customers, 0) END AS BIGINT) AS target_customers,
  CASE segment WHEN 'Champions' THEN 0.10 * revenue WHEN 'At Risk' THEN 0.25 * revenue END AS target_revenue
FROM a
