-- sector_stats: reference statement of the query's result, for DuckDB over the raw tables.
SELECT sector,
       CAST(avg(full_time_employees) AS DOUBLE) AS avg_employees,
       CAST(quantile_cont(market_cap, 0.5) AS DOUBLE) AS median_market_cap
FROM company_profiles
GROUP BY sector
