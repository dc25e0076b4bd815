-- first_purchase_month: reference SQL (DuckDB) over the shared clean/customer definitions.
SELECT customer_id, CAST(date_trunc('month', min(invoice_date)) AS DATE) AS cohort_month FROM clean GROUP BY customer_id
