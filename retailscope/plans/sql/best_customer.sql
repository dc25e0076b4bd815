-- best_customer: reference SQL (DuckDB) over the shared clean/customer definitions.
SELECT arg_min(customer_id, (-clv, customer_id)) AS customer_id, max(clv) AS max_clv FROM flagged WHERE in_market
