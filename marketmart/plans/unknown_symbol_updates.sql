-- unknown_symbol_updates: reference statement of the query's result, for DuckDB over the raw tables.
SELECT DISTINCT update_id, symbol, effective_date, received_at
FROM profile_updates
WHERE symbol NOT IN (SELECT symbol FROM company_profiles)
