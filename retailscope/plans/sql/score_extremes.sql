-- score_extremes: reference SQL (DuckDB) over the shared clean/customer definitions.
SELECT min(rfm_total) AS min_total, max(rfm_total) AS max_total,
  count(*) FILTER (WHERE rfm_score = '555') AS perfect, count(*) FILTER (WHERE rfm_score = '111') AS worst
FROM customers
