-- reactivation_curve: reference SQL (DuckDB) over the shared clean/customer definitions.
, p AS (SELECT DISTINCT customer_id, invoice_date AS t FROM clean),
q AS (SELECT *, lead(t) OVER (PARTITION BY customer_id ORDER BY t) AS later FROM p),
s AS (SELECT CAST(30 * i AS INT) AS days_inactive FROM range(0, 200) r(i)),
a AS (SELECT days_inactive, count(*) AS lapsed, count(*) FILTER (WHERE later <= t + to_days(days_inactive + 30)) AS returned
  FROM q, s, ref WHERE (later IS NULL OR later > t + to_days(days_inactive)) AND t + to_days(days_inactive + 30) <= last_ts GROUP BY 1)
SELECT *, 100.0 * returned / lapsed AS return_pct FROM a
