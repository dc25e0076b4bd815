-- country_value_rank: reference SQL (DuckDB) over the shared clean/customer definitions.
, c AS (SELECT country, count(DISTINCT customer_id) AS customers,
    round_even(CAST(sum(amount) AS DOUBLE) * 100, 0) / 100 AS revenue, count(DISTINCT invoice) AS invoices
  FROM clean WHERE country IS NOT NULL GROUP BY country),
v AS (SELECT country, customers, revenue, round_even(revenue / customers * 100, 0) / 100 AS revenue_per_customer,
    round_even(revenue / nullif(invoices, 0) * 100, 0) / 100 AS avg_order_value FROM c),
r AS (SELECT *, CAST(row_number() OVER (ORDER BY revenue_per_customer DESC, country) AS INT) AS rank FROM v)
SELECT country, rank, customers, revenue, revenue_per_customer, avg_order_value, country = 'Germany' AS is_market,
  country = 'United Kingdom' AS is_baseline,
  revenue_per_customer / (SELECT revenue_per_customer FROM v WHERE country = 'United Kingdom') AS ratio_to_baseline
FROM r WHERE rank <= 10 OR country IN ('Germany', 'United Kingdom')
