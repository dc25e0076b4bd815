-- country_value: reference SQL (DuckDB) over the shared clean/customer definitions.
, c AS (SELECT country, count(DISTINCT customer_id) AS customers,
    round_even(CAST(sum(amount) AS DOUBLE) * 100, 0) / 100 AS revenue, count(DISTINCT invoice) AS invoices
  FROM clean WHERE country IS NOT NULL GROUP BY country)
SELECT country, customers, revenue, invoices, round_even(revenue / customers * 100, 0) / 100 AS revenue_per_customer,
  round_even(revenue / nullif(invoices, 0) * 100, 0) / 100 AS avg_order_value FROM c
