-- segment_counts: reference SQL (DuckDB) over the shared clean/customer definitions.
SELECT segment, count(*) AS customers,
  round_even(100.0 * count(*) / (SELECT count(*) FROM customers) * 10, 0) / 10 AS pct,
  CAST(count(*) AS VARCHAR) || ' (' || CAST(round_even(100.0 * count(*) / (SELECT count(*) FROM customers) * 10, 0) / 10 AS VARCHAR) || '%)' AS label
FROM customers GROUP BY segment
