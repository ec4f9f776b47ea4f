-- state_labor_averages: reference statement of the query's result, for DuckDB over the raw tables.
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
),
state_dim AS (
    SELECT row_id AS state_id, state_area AS state_name, report_date,
           labor_force AS labor_force_size, employed AS employment_level,
           unemployed AS unemployment_level, CAST(round(CAST(unemployment_rate AS DECIMAL(28,12)), 2) AS DECIMAL(5,2)) AS unemployment_rate
    FROM numbered_labor
),
means AS (
    SELECT state_area, avg(labor_force) AS lf, avg(employed) AS emp, avg(unemployed) AS unemp,
           avg(unemployment_rate) AS rate
    FROM labor WHERE state_area IS NOT NULL GROUP BY state_area
)
SELECT s.*,
       CAST(round(CAST(m.lf AS DECIMAL(28,12)), 0) AS INTEGER) AS avg_labor_force,
       CAST(round(CAST(m.emp AS DECIMAL(28,12)), 0) AS INTEGER) AS avg_employment_level,
       CAST(round(CAST(m.unemp AS DECIMAL(28,12)), 0) AS INTEGER) AS avg_unemployment_level,
       CAST(round(CAST(m.rate AS DECIMAL(28,12)), 2) AS DECIMAL(5,2)) AS avg_unemployment_rate
FROM state_dim s LEFT JOIN means m ON m.state_area = s.state_name
