-- score_histogram: reference SQL (DuckDB) over the shared clean/customer definitions.
SELECT rfm_total, count(*) AS customers FROM customers GROUP BY rfm_total
