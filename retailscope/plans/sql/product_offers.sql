-- product_offers: reference SQL (DuckDB) over the shared clean/customer definitions.
, b AS (SELECT DISTINCT customer_id, invoice, stock_code FROM clean WHERE regexp_matches(stock_code, '^[0-9]')),
i AS (SELECT DISTINCT invoice, stock_code FROM b WHERE invoice IS NOT NULL),
pairs AS (SELECT x.stock_code AS p, y.stock_code AS q, count(*) AS n FROM i x JOIN i y ON x.invoice = y.invoice AND x.stock_code <> y.stock_code GROUP BY 1, 2),
own AS (SELECT DISTINCT customer_id, stock_code FROM b JOIN customers USING (customer_id) WHERE segment = 'New Customers'),
scores AS (SELECT customer_id, q AS stock_code, sum(n) AS score FROM own JOIN pairs ON p = stock_code GROUP BY 1, 2),
best AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, stock_code) AS rank FROM scores ANTI JOIN own USING (customer_id, stock_code))
SELECT customer_id, CAST(rank AS INT) AS rank, stock_code, CAST(score AS BIGINT) AS score FROM best WHERE rank <= 10
