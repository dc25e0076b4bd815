-- bad_row_audit: reference SQL (DuckDB) over the shared clean/customer definitions.
SELECT count(*) AS lines, count(*) FILTER (WHERE quantity <= 0) AS bad_quantity,
  count(*) FILTER (WHERE price <= 0) AS bad_price,
  count(*) FILTER (WHERE coalesce(starts_with(invoice, 'C'), false)) AS cancelled
FROM lines_once
