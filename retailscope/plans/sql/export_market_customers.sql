-- export_market_customers: reference SQL (DuckDB) over the shared clean/customer definitions.
SELECT * EXCLUDE (in_market) FROM flagged WHERE in_market
