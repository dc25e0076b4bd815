-- dataset_summary: reference SQL (DuckDB) over the shared clean/customer definitions.
SELECT count(*) AS lines, coalesce(CAST(sum(amount) AS DOUBLE), 0.0) AS revenue,
  count(DISTINCT customer_id) AS customers, count(DISTINCT invoice) AS invoices,
  count(DISTINCT country) AS countries, min(invoice_date) AS first_ts, max(invoice_date) AS last_ts
FROM clean
