-- quarantine_bad_lines: reference SQL (DuckDB) over the shared clean/customer definitions.
SELECT line_no,
  CASE WHEN customer_id IS NULL OR isnan(customer_id) THEN 'no_customer'
       WHEN coalesce(starts_with(invoice, 'C'), false) THEN 'cancelled'
       WHEN NOT coalesce(quantity > 0, false) THEN 'bad_quantity'
       ELSE 'bad_price' END AS reason,
  invoice, quantity, price, customer_id, country
FROM lines_once
WHERE customer_id IS NULL OR isnan(customer_id) OR coalesce(starts_with(invoice, 'C'), false)
   OR NOT coalesce(quantity > 0, false) OR NOT coalesce(price > 0, false)
