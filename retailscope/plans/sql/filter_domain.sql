-- filter_domain: reference SQL (DuckDB) over the shared clean/customer definitions.
SELECT coalesce(list_sort(list(DISTINCT segment)), []) AS segments, CAST(trunc(quantile_cont(monetary, 0.95)) AS BIGINT) AS monetary_p95 FROM customers
