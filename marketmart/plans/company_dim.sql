-- company_dim: reference statement of the query's result, for DuckDB over the raw tables.
WITH company_dim AS (
    SELECT CAST(row_number() OVER (ORDER BY symbol) AS BIGINT) AS company_id,
           CAST(NULL AS BIGINT) AS industry_id,
           symbol, short_name, long_name, sector, industry, exchange,
           city AS headquarters, full_time_employees, business_summary
    FROM company_profiles
)
SELECT company_id, industry_id, symbol, short_name, long_name, sector, industry, exchange, headquarters, full_time_employees, business_summary FROM company_dim
