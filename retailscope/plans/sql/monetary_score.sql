-- monetary_score: reference SQL (DuckDB) over the shared clean/customer definitions.
SELECT customer_id, monetary, m_rank, m_score FROM scored
