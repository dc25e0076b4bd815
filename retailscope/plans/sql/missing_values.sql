-- missing_values: reference SQL (DuckDB) over the shared clean/customer definitions.
, m AS (
  SELECT count(*) AS n_,
    count(*) FILTER (WHERE line_no IS NULL) AS line_no,
    count(*) FILTER (WHERE invoice IS NULL) AS invoice,
    count(*) FILTER (WHERE stock_code IS NULL) AS stock_code,
    count(*) FILTER (WHERE description IS NULL) AS description,
    count(*) FILTER (WHERE quantity IS NULL) AS quantity,
    count(*) FILTER (WHERE invoice_date IS NULL) AS invoice_date,
    count(*) FILTER (WHERE price IS NULL OR isnan(price)) AS price,
    count(*) FILTER (WHERE customer_id IS NULL OR isnan(customer_id)) AS customer_id,
    count(*) FILTER (WHERE country IS NULL) AS country,
    count(*) FILTER (WHERE loaded_at IS NULL) AS loaded_at
  FROM retail_lines
)
SELECT column_name, missing, round_even(100.0 * missing / n_ * 100, 0) / 100 AS missing_pct
FROM (UNPIVOT m ON line_no, invoice, stock_code, description, quantity, invoice_date, price, customer_id, country, loaded_at
      INTO NAME column_name VALUE missing)
