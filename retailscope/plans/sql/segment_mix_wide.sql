-- segment_mix_wide: reference SQL (DuckDB) over the shared clean/customer definitions.
, c AS (SELECT segment, count(*) AS n, count(*) FILTER (WHERE in_market) AS m FROM flagged GROUP BY segment)
SELECT segment, CASE WHEN m > 0 THEN m END AS market_count,
  CASE WHEN m > 0 THEN round_even(100.0 * m / sum(m) OVER () * 10, 0) / 10 END AS market_pct,
  round_even(100.0 * n / sum(n) OVER () * 10, 0) / 10 AS global_pct FROM c
