-- box_stats: reference SQL (DuckDB) over the shared clean/customer definitions.
, m AS (
  SELECT CASE WHEN in_market THEN 'market' ELSE 'rest' END AS grp, 'monetary' AS metric, monetary AS v FROM flagged
  UNION ALL SELECT CASE WHEN in_market THEN 'market' ELSE 'rest' END, 'frequency', CAST(frequency AS DOUBLE) FROM flagged
  UNION ALL SELECT CASE WHEN in_market THEN 'market' ELSE 'rest' END, 'recency', CAST(recency AS DOUBLE) FROM flagged),
q AS (SELECT grp, metric, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3, avg(v) AS mean FROM m GROUP BY 1, 2)
SELECT q.grp, q.metric, q.q1, q.median, q.q3,
  min(m.v) FILTER (WHERE m.v >= q.q1 - 1.5 * (q.q3 - q.q1)) AS low_whisker,
  max(m.v) FILTER (WHERE m.v <= q.q3 + 1.5 * (q.q3 - q.q1)) AS high_whisker,
  count(*) FILTER (WHERE m.v < q.q1 - 1.5 * (q.q3 - q.q1) OR m.v > q.q3 + 1.5 * (q.q3 - q.q1)) AS outliers, q.mean
FROM q JOIN m ON m.grp = q.grp AND m.metric = q.metric GROUP BY q.grp, q.metric, q.q1, q.median, q.q3, q.mean
