-- frequency_score: reference SQL (DuckDB) over the shared clean/customer definitions.
SELECT customer_id, frequency, f_rank, f_score FROM scored
