-- location_dim: reference statement of the query's result, for DuckDB over the raw tables.
WITH labor AS (
    SELECT fips_code, state_area, CASE WHEN regexp_full_match(report_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(report_date, '%Y-%m-%d') AS DATE) END AS report_date,
           population, labor_force, labor_force_pct, employed, employed_pct, unemployed,
           unemployment_rate
    FROM labor_stats
),
numbered_labor AS (
    SELECT CAST(row_number() OVER (ORDER BY fips_code ASC NULLS LAST, state_area ASC NULLS LAST,
                report_date ASC NULLS LAST, population ASC NULLS LAST, labor_force ASC NULLS LAST,
                labor_force_pct ASC NULLS LAST, employed ASC NULLS LAST, employed_pct ASC NULLS LAST,
                unemployed ASC NULLS LAST, unemployment_rate ASC NULLS LAST) AS BIGINT) AS row_id,
           *
    FROM labor
),
location_dim AS (
    SELECT row_id AS location_id, fips_code, state_area, 'United States' AS country, population,
           labor_force, unemployment_rate, report_date AS date
    FROM numbered_labor
)
SELECT location_id, fips_code, state_area, country, population, labor_force, unemployment_rate, date
FROM location_dim
