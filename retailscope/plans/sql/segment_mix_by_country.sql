-- segment_mix_by_country: reference SQL (DuckDB) over the shared clean/customer definitions.
, pairs AS (SELECT DISTINCT country AS market, customer_id FROM clean WHERE country IS NOT NULL),
per AS (SELECT p.market, c.segment, count(*) AS n FROM pairs p JOIN customers c ON c.customer_id = p.customer_id GROUP BY 1, 2),
g AS (SELECT segment, round_even(100.0 * count(*) / (SELECT count(*) FROM customers) * 10, 0) / 10 AS global_pct FROM customers GROUP BY segment)
SELECT per.market, per.segment, per.n AS market_count,
  round_even(100.0 * per.n / sum(per.n) OVER (PARTITION BY per.market) * 10, 0) / 10 AS market_pct, g.global_pct
FROM per JOIN g ON g.segment = per.segment
