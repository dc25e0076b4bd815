-- segment_mix_long: reference SQL (DuckDB) over the shared clean/customer definitions.
SELECT 'Global' AS scope, segment, round_even(100.0 * count(*) / (SELECT count(*) FROM customers) * 10, 0) / 10 AS pct
FROM customers GROUP BY segment
UNION ALL
SELECT 'Germany', segment, round_even(100.0 * count(*) / (SELECT count(*) FROM flagged WHERE in_market) * 10, 0) / 10
FROM flagged WHERE in_market GROUP BY segment
