-- top_revenue_growth: reference statement of the query's result, for DuckDB over the raw tables.
SELECT CAST(row_number() OVER (ORDER BY revenue_growth DESC, symbol) AS INTEGER) AS rank,
       symbol, short_name, revenue_growth
FROM company_profiles
WHERE revenue_growth IS NOT NULL
ORDER BY revenue_growth DESC, symbol
LIMIT 10
