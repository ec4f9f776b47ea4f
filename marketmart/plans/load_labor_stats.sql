-- load_labor_stats: reference statement of the query's result, for DuckDB over the raw tables.
SELECT fips_code, state_area, CASE WHEN regexp_full_match(report_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(report_date, '%Y-%m-%d') AS DATE) END AS report_date,
       population, labor_force, labor_force_pct, employed, employed_pct, unemployed,
       unemployment_rate
FROM labor_stats
