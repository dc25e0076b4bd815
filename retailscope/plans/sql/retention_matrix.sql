-- retention_matrix: reference SQL (DuckDB) over the shared clean/customer definitions.
, p AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', invoice_date) AS DATE) AS active_month FROM clean),
q AS (SELECT *, min(active_month) OVER (PARTITION BY customer_id) AS cohort_month FROM p),
idx AS (SELECT customer_id, cohort_month,
  CAST((year(active_month) - year(cohort_month)) * 12 + month(active_month) - month(cohort_month) AS INT) AS cohort_index FROM q),
cnt AS (SELECT cohort_month, cohort_index, count(DISTINCT customer_id) AS customers FROM idx GROUP BY 1, 2),
cells AS (SELECT *, max(customers) FILTER (WHERE cohort_index = 0) OVER (PARTITION BY cohort_month) AS cohort_size FROM cnt),
ages AS (SELECT range AS a FROM range(0, (SELECT max(cohort_index) + 1 FROM cells))),
grid AS (SELECT c.cohort_month, c.cohort_size, a.a FROM (SELECT DISTINCT cohort_month, cohort_size FROM cells) c, ages a)
SELECT g.cohort_month, g.cohort_size, list(100.0 * x.customers / g.cohort_size ORDER BY g.a) AS retention
FROM grid g LEFT JOIN cells x ON x.cohort_month = g.cohort_month AND x.cohort_index = g.a
GROUP BY g.cohort_month, g.cohort_size
