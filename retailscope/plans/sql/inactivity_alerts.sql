-- inactivity_alerts: reference SQL (DuckDB) over the shared clean/customer definitions.
, p AS (SELECT DISTINCT customer_id, invoice_date AS t FROM clean),
q AS (SELECT *, lead(t) OVER (PARTITION BY customer_id ORDER BY t) AS returned_ts FROM p),
a AS (SELECT *, t + to_days(CAST(days_inactive AS INT)) AS alert_ts FROM q, (VALUES (90), (120)) d(days_inactive))
SELECT customer_id, t AS last_purchase, days_inactive, alert_ts, returned_ts FROM a, ref
WHERE alert_ts <= reference_ts AND (returned_ts IS NULL OR returned_ts > alert_ts)
