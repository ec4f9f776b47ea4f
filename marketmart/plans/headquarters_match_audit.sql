-- headquarters_match_audit: reference statement of the query's result, for DuckDB over the raw tables.
SELECT symbol, city
FROM company_profiles p
WHERE NOT EXISTS (SELECT 1 FROM labor_stats l WHERE l.state_area = p.city)
