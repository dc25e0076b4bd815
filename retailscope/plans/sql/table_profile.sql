-- table_profile: reference SQL (DuckDB) over the shared clean/customer definitions.
, c AS (SELECT count(*) AS n_, count(line_no) AS line_no, count(invoice) AS invoice, count(stock_code) AS stock_code,
    count(description) AS description, count(quantity) AS quantity, count(invoice_date) AS invoice_date, count(price) AS price,
    count(customer_id) AS customer_id, count(country) AS country, count(loaded_at) AS loaded_at FROM retail_lines),
u AS (UNPIVOT c ON line_no, invoice, stock_code, description, quantity, invoice_date, price, customer_id, country, loaded_at
      INTO NAME column_name VALUE non_null),
t AS (SELECT * FROM (VALUES ('line_no', 1, 'bigint'), ('invoice', 2, 'string'), ('stock_code', 3, 'string'),
    ('description', 4, 'string'), ('quantity', 5, 'bigint'), ('invoice_date', 6, 'timestamp_ntz'), ('price', 7, 'double'),
    ('customer_id', 8, 'double'), ('country', 9, 'string'), ('loaded_at', 10, 'timestamp_ntz')) v(column_name, position, data_type))
SELECT t.column_name, CAST(t.position AS INT) AS position, t.data_type, u.non_null, u.n_ AS rows FROM t JOIN u ON u.column_name = t.column_name
