-- describe_market_customers: reference SQL (DuckDB) over the shared clean/customer definitions.
, mc AS (SELECT * FROM flagged WHERE in_market), names AS (SELECT * FROM (VALUES ('recency', 0), ('frequency', 1), ('monetary', 2), ('clv', 3)) t(metric, o)),
m AS (
  SELECT 'recency' AS metric, CAST(recency AS DOUBLE) AS v FROM mc
  UNION ALL SELECT 'frequency', CAST(frequency AS DOUBLE) FROM mc
  UNION ALL SELECT 'monetary', monetary FROM mc
  UNION ALL SELECT 'clv', clv FROM mc)
SELECT n.metric, count(m.v) AS count, round_even(avg(m.v) * 100, 0) / 100 AS mean, round_even(stddev_samp(m.v) * 100, 0) / 100 AS std,
  round_even(min(m.v) * 100, 0) / 100 AS min, round_even(quantile_cont(m.v, 0.25) * 100, 0) / 100 AS p25,
  round_even(quantile_cont(m.v, 0.5) * 100, 0) / 100 AS p50, round_even(quantile_cont(m.v, 0.75) * 100, 0) / 100 AS p75,
  round_even(max(m.v) * 100, 0) / 100 AS max
FROM names n LEFT JOIN m ON m.metric = n.metric GROUP BY n.metric
