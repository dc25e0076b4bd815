-- cohort_index: reference SQL (DuckDB) over the shared clean/customer definitions.
, p AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', invoice_date) AS DATE) AS active_month FROM clean),
q AS (SELECT *, min(active_month) OVER (PARTITION BY customer_id) AS cohort_month FROM p)
SELECT customer_id, active_month, cohort_month,
  CAST((year(active_month) - year(cohort_month)) * 12 + month(active_month) - month(cohort_month) AS INT) AS cohort_index FROM q
