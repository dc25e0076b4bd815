-- segment_summary: reference SQL (DuckDB) over the shared clean/customer definitions.
SELECT segment, count(*) AS customers,
  round_even(avg(recency) * 100, 0) / 100 AS avg_recency,
  round_even(avg(frequency) * 100, 0) / 100 AS avg_frequency,
  round_even(avg(monetary) * 100, 0) / 100 AS avg_monetary,
  round_even(sum(monetary) * 100, 0) / 100 AS revenue,
  round_even(100.0 * count(*) / (SELECT count(*) FROM customers) * 10, 0) / 10 AS customer_pct
FROM customers GROUP BY segment
