-- market_comparison: reference SQL (DuckDB) over the shared clean/customer definitions.
, g AS (SELECT avg(recency) AS avg_recency, avg(frequency) AS avg_frequency, avg(monetary) AS avg_monetary,
    quantile_cont(monetary, 0.5) AS median_monetary, avg(clv) AS avg_clv, quantile_cont(clv, 0.5) AS median_clv,
    100.0 * avg(CASE WHEN segment = 'Champions' THEN 1.0 ELSE 0.0 END) AS champions_pct FROM customers),
mk AS (SELECT avg(recency) AS avg_recency, avg(frequency) AS avg_frequency, avg(monetary) AS avg_monetary,
    quantile_cont(monetary, 0.5) AS median_monetary, avg(clv) AS avg_clv, quantile_cont(clv, 0.5) AS median_clv,
    100.0 * avg(CASE WHEN segment = 'Champions' THEN 1.0 ELSE 0.0 END) AS champions_pct FROM flagged WHERE in_market),
gl AS (UNPIVOT g ON COLUMNS(*) INTO NAME metric VALUE global_value),
ml AS (UNPIVOT mk ON COLUMNS(*) INTO NAME metric VALUE market_value)
SELECT gl.metric, CAST(gl.global_value AS DOUBLE) AS global_value, CAST(ml.market_value AS DOUBLE) AS market_value,
  ml.market_value - gl.global_value AS difference, ml.market_value / nullif(gl.global_value, 0) AS ratio,
  CASE WHEN ml.market_value > gl.global_value THEN 'higher' WHEN ml.market_value < gl.global_value THEN 'lower'
       WHEN ml.market_value = gl.global_value THEN 'equal' END AS direction
FROM gl LEFT JOIN ml ON ml.metric = gl.metric
