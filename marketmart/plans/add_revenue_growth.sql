-- add_revenue_growth: reference statement of the query's result, for DuckDB over the raw tables.
WITH company_dim AS (
    SELECT CAST(row_number() OVER (ORDER BY symbol) AS BIGINT) AS company_id,
           CAST(NULL AS BIGINT) AS industry_id,
           symbol, short_name, long_name, sector, industry, exchange,
           city AS headquarters, full_time_employees, business_summary
    FROM company_profiles
),
labor AS (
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
fact_rows AS (
    SELECT c.company_id, l.location_id AS state_id, p.symbol, l.state_area, l.fips_code,
           p.market_cap, p.sector, CAST(round(CAST(l.unemployment_rate AS DECIMAL(28,12)), 2) AS DECIMAL(5,2)) AS unemployment_rate
    FROM company_profiles p
    JOIN company_dim c ON c.symbol = p.symbol
    JOIN location_dim l ON l.state_area = p.city AND l.date = DATE '1976-01-01'
),
fact AS (
    SELECT CAST(row_number() OVER (ORDER BY company_id, state_id, unemployment_rate ASC NULLS LAST) AS BIGINT)
               AS fact_id,
           *
    FROM fact_rows
),
growth_fact AS (
    SELECT f.*, CAST(round(CAST(p.revenue_growth AS DECIMAL(28,12)), 2) AS DECIMAL(5,2)) AS revenue_growth
    FROM fact f JOIN company_profiles p ON p.symbol = f.symbol
)
SELECT fact_id, company_id, state_id, symbol, state_area, fips_code, market_cap, sector, unemployment_rate, revenue_growth FROM growth_fact
