-- build_cohort_tables: reference SQL (DuckDB) over the shared clean/customer definitions.
, p AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', invoice_date) AS DATE) AS active_month FROM clean),
q AS (SELECT *, min(active_month) OVER (PARTITION BY customer_id) AS cohort_month FROM p),
idx AS (SELECT customer_id, active_month, cohort_month,
  CAST((year(active_month) - year(cohort_month)) * 12 + month(active_month) - month(cohort_month) AS INT) AS cohort_index FROM q),
cnt AS (SELECT cohort_month, cohort_index, count(DISTINCT customer_id) AS customers FROM idx GROUP BY 1, 2),
cells AS (SELECT *, max(customers) FILTER (WHERE cohort_index = 0) OVER (PARTITION BY cohort_month) AS cohort_size FROM cnt),
ret AS (SELECT cohort_month, cohort_index, customers, cohort_size, 100.0 * customers / cohort_size AS retention_pct FROM cells),
curve AS (SELECT cohort_index, avg(retention_pct) AS avg_retention, count(*) AS cohorts FROM ret GROUP BY cohort_index)
SELECT cohort_month, cohort_index, customers, retention_pct FROM ret
