-- second_purchase_conversion: reference SQL (DuckDB) over the shared clean/customer definitions.
, f AS (SELECT customer_id, min(invoice_date) AS t FROM clean GROUP BY 1),
c AS (SELECT t, EXISTS (SELECT 1 FROM clean l WHERE l.customer_id = f.customer_id AND l.invoice_date > t AND l.invoice_date <= t + INTERVAL 45 DAY) AS again
  FROM f, ref WHERE t + INTERVAL 45 DAY <= last_ts)
SELECT CAST(date_trunc('month', t) AS DATE) AS cohort_month, count(*) AS customers, count(*) FILTER (WHERE again) AS converted,
  100.0 * count(*) FILTER (WHERE again) / count(*) AS conversion_pct, 100.0 * count(*) FILTER (WHERE again) / count(*) >= 30 AS target_met
FROM c GROUP BY 1
