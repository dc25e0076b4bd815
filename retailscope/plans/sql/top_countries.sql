-- top_countries: reference SQL (DuckDB) over the shared clean/customer definitions.
, c AS (SELECT country, CAST(sum(amount) AS DOUBLE) AS revenue FROM clean WHERE country IS NOT NULL GROUP BY country)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, country) AS INT) AS rank, country, revenue,
  '£' || CAST(CAST(round_even(revenue / 1000, 0) AS BIGINT) AS VARCHAR) || 'K' AS label
FROM c ORDER BY revenue DESC, country LIMIT 10
