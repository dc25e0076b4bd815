-- campaign_contacts: reference SQL (DuckDB) over the shared clean/customer definitions.
, f AS (SELECT customer_id, min(invoice_date) AS t FROM clean GROUP BY 1),
p AS (SELECT DISTINCT customer_id, invoice_date AS t FROM clean),
q AS (SELECT *, lead(t) OVER (PARTITION BY customer_id ORDER BY t) AS later FROM p),
due AS (
  SELECT customer_id, message, t + to_days(CAST(n AS INT)) AS due_ts FROM f, (VALUES ('survey', 3), ('offer', 7), ('discount', 21)) m(message, n)
  UNION ALL
  SELECT customer_id, 'win_back', t + INTERVAL 45 DAY FROM f
  WHERE NOT EXISTS (SELECT 1 FROM clean l WHERE l.customer_id = f.customer_id AND l.invoice_date > t AND l.invoice_date <= t + INTERVAL 45 DAY)
  UNION ALL
  SELECT customer_id, 'inactive_' || n, t + to_days(CAST(n AS INT)) FROM q, (VALUES (90), (120)) m(n) WHERE later IS NULL OR later > t + to_days(CAST(n AS INT))
  UNION ALL
  SELECT customer_id, 'christmas', make_timestamp(year(t) + 1, 10, 1, 0, 0, 0) FROM f WHERE month(t) IN (11, 12))
SELECT customer_id, message, due_ts FROM due, ref WHERE due_ts <= reference_ts
