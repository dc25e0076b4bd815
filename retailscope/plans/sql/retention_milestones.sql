-- retention_milestones: reference SQL (DuckDB) over the shared clean/customer definitions.
, p AS (SELECT DISTINCT customer_id, year(invoice_date) * 12 + month(invoice_date) AS m FROM clean),
q AS (SELECT *, min(m) OVER (PARTITION BY customer_id) AS cohort FROM p),
cells AS (SELECT cohort, m - cohort AS age, count(*) AS n FROM q GROUP BY ALL),
shares AS (SELECT age, 100.0 * n / max(n) FILTER (WHERE age = 0) OVER (PARTITION BY cohort) AS share FROM cells)
SELECT CAST(age AS INT) AS cohort_index, avg(share) AS avg_retention FROM shares
WHERE age IN (0, 1, 2, 3, 6, 12, 18, 24) GROUP BY age
