-- Shared definitions for the reference SQL of the customer reports (DuckDB).
-- clean: each line_no once, the four cleaning rules, text ids, exact amounts.
-- customers: the scored customer table.
lines_once AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY line_no) AS rn_ FROM retail_lines) WHERE rn_ = 1
),
clean AS (
  SELECT line_no, invoice, stock_code, description, quantity, invoice_date, price,
         CAST(CAST(customer_id AS BIGINT) AS VARCHAR) AS customer_id, country,
         CAST(quantity AS DECIMAL(18,0)) * CAST(CAST(price AS VARCHAR) AS DECIMAL(19,9)) AS amount
  FROM lines_once
  WHERE customer_id IS NOT NULL AND NOT isnan(customer_id)
    AND NOT coalesce(starts_with(invoice, 'C'), false)
    AND quantity > 0 AND price > 0
),
ref AS (SELECT max(invoice_date) AS last_ts, max(invoice_date) + INTERVAL 1 DAY AS reference_ts FROM clean),
totals AS (
  SELECT customer_id, max(invoice_date) AS last_ts, count(DISTINCT invoice) AS frequency,
         sum(amount) AS spend, arg_min(country, line_no) FILTER (WHERE country IS NOT NULL) AS country
  FROM clean GROUP BY customer_id
),
rfm AS (
  SELECT t.customer_id,
         CAST(floor((epoch_us(r.reference_ts) - epoch_us(t.last_ts)) / 86400000000) AS BIGINT) AS recency,
         CAST(t.frequency AS BIGINT) AS frequency,
         round_even(CAST(t.spend AS DOUBLE) * 100, 0) / 100 AS monetary,
         t.country
  FROM totals t, ref r
),
redges AS (SELECT quantile_cont(recency, [0.2, 0.4, 0.6, 0.8]) AS q FROM rfm),
ranked AS (
  SELECT rfm.*,
         CAST(5 - ((recency > q[1])::INT + (recency > q[2])::INT + (recency > q[3])::INT + (recency > q[4])::INT) AS INT) AS r_score,
         row_number() OVER (ORDER BY frequency, customer_id) AS f_rank,
         row_number() OVER (ORDER BY monetary, customer_id) AS m_rank,
         count(*) OVER () AS n_
  FROM rfm, redges
),
scored AS (
  SELECT *,
         CAST(CASE WHEN n_ <= 1 THEN 1 ELSE greatest(1, ceil((f_rank - 1) * 5 / (n_ - 1))) END AS INT) AS f_score,
         CAST(CASE WHEN n_ <= 1 THEN 1 ELSE greatest(1, ceil((m_rank - 1) * 5 / (n_ - 1))) END AS INT) AS m_score,
         round_even(CAST(frequency AS DOUBLE) * monetary / CAST(recency AS DOUBLE) * 100, 0) / 100 AS clv
  FROM ranked
),
tiered AS (
  SELECT *, row_number() OVER (ORDER BY clv, customer_id) AS c_rank FROM scored
),
customers AS (
  SELECT customer_id, recency, frequency, monetary, r_score, f_score, m_score,
         CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS rfm_score,
         CAST(r_score + f_score + m_score AS INT) AS rfm_total,
         CASE
           WHEN r_score >= 4 AND f_score >= 4 AND m_score >= 4 THEN 'Champions'
           WHEN r_score >= 3 AND f_score >= 3 AND m_score >= 3 THEN 'Loyal Customers'
           WHEN r_score >= 4 AND f_score <= 2 THEN 'New Customers'
           WHEN r_score >= 3 AND f_score >= 2 AND m_score >= 2 THEN 'Potential Loyalists'
           WHEN r_score <= 2 AND f_score >= 4 AND m_score >= 4 THEN 'Can''t Lose Them'
           WHEN r_score <= 2 AND f_score >= 2 AND m_score >= 2 THEN 'At Risk'
           WHEN r_score = 2 AND f_score <= 2 THEN 'About To Sleep'
           WHEN r_score <= 2 AND f_score <= 2 AND m_score <= 2 THEN 'Hibernating'
           ELSE 'Needs Attention'
         END AS segment,
         clv,
         (['Bronze', 'Silver', 'Gold', 'Platinum'])[CAST(CASE WHEN n_ <= 1 THEN 1 ELSE greatest(1, ceil((c_rank - 1) * 4 / (n_ - 1))) END AS BIGINT)] AS clv_tier,
         country
  FROM tiered
),
members AS (SELECT DISTINCT customer_id FROM clean WHERE country = 'Germany'),
flagged AS (
  SELECT c.*, m.customer_id IS NOT NULL AS in_market
  FROM customers c LEFT JOIN members m ON c.customer_id = m.customer_id
)
