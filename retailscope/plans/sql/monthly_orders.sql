-- monthly_orders: reference SQL (DuckDB) over the shared clean/customer definitions.
SELECT CAST(date_trunc('month', invoice_date) AS DATE) AS month, count(DISTINCT invoice) AS orders
FROM clean GROUP BY 1
