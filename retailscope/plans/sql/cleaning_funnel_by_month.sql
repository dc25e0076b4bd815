-- cleaning_funnel_by_month: reference SQL (DuckDB) over the shared clean/customer definitions.
, reasons AS (
  SELECT CAST(date_trunc('month', invoice_date) AS DATE) AS month,
       CASE WHEN customer_id IS NULL OR isnan(customer_id) THEN 1
       WHEN coalesce(starts_with(invoice, 'C'), false) THEN 2
       WHEN NOT coalesce(quantity > 0, false) THEN 3
       WHEN NOT coalesce(price > 0, false) THEN 4 ELSE 5 END AS failed
  FROM lines_once
)
SELECT month, CAST(s.step AS INT) AS step, rule, count(*) FILTER (WHERE failed >= s.step) AS rows_in,
  count(*) FILTER (WHERE failed = s.step) AS removed, count(*) FILTER (WHERE failed > s.step) AS rows_out
FROM reasons, (VALUES (1, 'no_customer'), (2, 'cancelled'), (3, 'bad_quantity'), (4, 'bad_price')) s(step, rule)
GROUP BY month, s.step, rule
