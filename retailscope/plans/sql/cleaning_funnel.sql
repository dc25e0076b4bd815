-- cleaning_funnel: reference SQL (DuckDB) over the shared clean/customer definitions.
, reasons AS (
  SELECT CASE WHEN customer_id IS NULL OR isnan(customer_id) THEN 1
       WHEN coalesce(starts_with(invoice, 'C'), false) THEN 2
       WHEN NOT coalesce(quantity > 0, false) THEN 3
       WHEN NOT coalesce(price > 0, false) THEN 4 ELSE 5 END AS step
  FROM lines_once
), steps AS (
  SELECT s.step, s.rule, (SELECT count(*) FROM reasons r WHERE r.step >= s.step) AS rows_in,
         (SELECT count(*) FROM reasons r WHERE r.step = s.step) AS removed
  FROM (VALUES (1, 'no_customer'), (2, 'cancelled'), (3, 'bad_quantity'), (4, 'bad_price')) s(step, rule)
)
SELECT CAST(step AS INT) AS step, rule, rows_in, removed, rows_in - removed AS rows_out FROM steps
