-- campaign_sizing: reference SQL (DuckDB) over the shared clean/customer definitions.
, m AS (SELECT * FROM flagged WHERE in_market), a AS (
  SELECT count(*) FILTER (WHERE segment = 'Champions') AS champions,
    count(*) FILTER (WHERE segment = 'At Risk') AS at_risk,
    count(*) FILTER (WHERE segment = 'Can''t Lose Them') AS cant_lose,
    count(*) FILTER (WHERE segment = 'New Customers') AS new_customers,
    count(*) FILTER (WHERE segment = 'Hibernating') AS hibernating,
    count(*) FILTER (WHERE clv_tier = 'Platinum') AS platinum,
    coalesce(sum(monetary) FILTER (WHERE segment = 'Champions'), 0.0) AS champions_revenue,
    coalesce(sum(monetary) FILTER (WHERE segment = 'At Risk'), 0.0) AS at_risk_revenue,
    coalesce(sum(monetary) FILTER (WHERE segment = 'Can''t Lose Them'), 0.0) AS cant_lose_revenue,
    avg(monetary) AS mean_spend FROM m)
SELECT *, 0.10 * champions_revenue AS protected_revenue, CAST(round_even(0.25 * at_risk, 0) AS BIGINT) AS winback_customers,
  0.25 * at_risk_revenue AS winback_revenue, CAST(round_even(0.30 * new_customers, 0) AS BIGINT) AS converted_customers FROM a
