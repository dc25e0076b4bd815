-- country_leaders: reference SQL (DuckDB) over the shared clean/customer definitions.
, c AS (SELECT country, count(*) AS lines, sum(amount) AS exact FROM clean WHERE country IS NOT NULL GROUP BY country),
a AS (SELECT country, lines FROM c ORDER BY lines DESC, country LIMIT 15),
b AS (SELECT country, round_even(CAST(exact AS DOUBLE) * 100, 0) / 100 AS revenue FROM c ORDER BY exact DESC, country LIMIT 15)
SELECT coalesce(a.country, b.country) AS country, coalesce(a.lines, 0) AS lines, coalesce(b.revenue, 0.0) AS revenue
FROM a FULL OUTER JOIN b ON a.country = b.country
