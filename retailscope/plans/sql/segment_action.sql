-- segment_action: reference SQL (DuckDB) over the shared clean/customer definitions.
SELECT customer_id, segment,
  CASE segment WHEN 'Champions' THEN 'Protect' WHEN 'Loyal Customers' THEN 'Retain'
    WHEN 'New Customers' THEN 'Onboard' WHEN 'Potential Loyalists' THEN 'Nurture'
    WHEN 'Can''t Lose Them' THEN 'CRITICAL' WHEN 'At Risk' THEN 'URGENT'
    WHEN 'About To Sleep' THEN 'Activate' WHEN 'Hibernating' THEN 'Re-engage'
    WHEN 'Needs Attention' THEN 'Monitor' ELSE 'Standard' END AS action
FROM customers
