-- rf_matrix: reference SQL (DuckDB) over the shared clean/customer definitions.
SELECT r_score,
  round_even(avg(monetary) FILTER (WHERE f_score = 1), 0) AS f1,
  round_even(avg(monetary) FILTER (WHERE f_score = 2), 0) AS f2,
  round_even(avg(monetary) FILTER (WHERE f_score = 3), 0) AS f3,
  round_even(avg(monetary) FILTER (WHERE f_score = 4), 0) AS f4,
  round_even(avg(monetary) FILTER (WHERE f_score = 5), 0) AS f5
FROM customers GROUP BY r_score
