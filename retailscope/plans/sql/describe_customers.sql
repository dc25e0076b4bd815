-- describe_customers: reference SQL (DuckDB) over the shared clean/customer definitions.
, m AS (
  SELECT 'recency' AS metric, 0 AS o, CAST(recency AS DOUBLE) AS v FROM customers
  UNION ALL SELECT 'frequency', 1, CAST(frequency AS DOUBLE) FROM customers
  UNION ALL SELECT 'monetary', 2, monetary FROM customers
  UNION ALL SELECT 'clv', 3, clv FROM customers)
SELECT metric, count(v) AS count, round_even(avg(v) * 100, 0) / 100 AS mean, round_even(stddev_samp(v) * 100, 0) / 100 AS std,
  round_even(min(v) * 100, 0) / 100 AS min, round_even(quantile_cont(v, 0.25) * 100, 0) / 100 AS p25,
  round_even(quantile_cont(v, 0.5) * 100, 0) / 100 AS p50, round_even(quantile_cont(v, 0.75) * 100, 0) / 100 AS p75,
  round_even(max(v) * 100, 0) / 100 AS max
FROM m GROUP BY metric
