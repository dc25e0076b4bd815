-- clv_tier_summary: reference SQL (DuckDB) over the shared clean/customer definitions.
, t AS (
  SELECT clv_tier, count(*) AS customers, round_even(avg(clv) * 100, 0) / 100 AS avg_clv,
    round_even(avg(monetary) * 100, 0) / 100 AS avg_monetary, round_even(avg(frequency) * 100, 0) / 100 AS avg_frequency,
    round_even(sum(monetary) * 100, 0) / 100 AS revenue
  FROM customers GROUP BY clv_tier)
SELECT *, round_even(100.0 * revenue / sum(revenue) OVER () * 10, 0) / 10 AS revenue_pct FROM t
