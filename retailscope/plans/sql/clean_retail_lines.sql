-- clean_retail_lines: reference SQL (DuckDB) over the shared clean/customer definitions.
SELECT line_no, invoice, stock_code, description, quantity, invoice_date, price,
  customer_id, country, CAST(amount AS DOUBLE) AS line_total FROM clean
