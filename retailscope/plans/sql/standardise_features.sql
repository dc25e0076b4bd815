-- standardise_features: reference SQL (DuckDB) over the shared clean/customer definitions.
, s AS (SELECT avg(recency) AS mr, stddev_pop(recency) AS sr, avg(frequency) AS mf, stddev_pop(frequency) AS sf,
    avg(monetary) AS mm, stddev_pop(monetary) AS sm FROM customers)
SELECT customer_id,
  CASE WHEN sr = 0 THEN 0.0 ELSE (recency - mr) / sr END AS z_recency,
  CASE WHEN sf = 0 THEN 0.0 ELSE (frequency - mf) / sf END AS z_frequency,
  CASE WHEN sm = 0 THEN 0.0 ELSE (monetary - mm) / sm END AS z_monetary
FROM customers, s
