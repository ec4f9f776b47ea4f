-- load_company_profiles: reference statement of the query's result, for DuckDB over the raw tables.
SELECT symbol, short_name, long_name, sector, industry, exchange, city, state, country,
       full_time_employees, business_summary, market_cap, ebitda, revenue_growth,
       current_price, profile_date
FROM company_profiles
