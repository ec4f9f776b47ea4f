-- foreign_key_orphans: reference statement of the query's result, for DuckDB over the raw tables.
WITH company_dim AS (
    SELECT CAST(row_number() OVER (ORDER BY symbol) AS BIGINT) AS company_id,
           CAST(NULL AS BIGINT) AS industry_id,
           symbol, short_name, long_name, sector, industry, exchange,
           city AS headquarters, full_time_employees, business_summary
    FROM company_profiles
),
cleaned AS (
    SELECT company_id, industry_id, symbol,
           array_to_string(list_transform(regexp_extract_all(lower(trim(short_name)), '[\p{L}\p{N}]+|[^\p{L}\p{N}]+'), lambda w: upper(substring(w, 1, 1)) || substring(w, 2)), '') AS short_name,
           array_to_string(list_transform(regexp_extract_all(lower(trim(long_name)), '[\p{L}\p{N}]+|[^\p{L}\p{N}]+'), lambda w: upper(substring(w, 1, 1)) || substring(w, 2)), '') AS long_name,
           sector, industry, exchange, headquarters, full_time_employees, business_summary
    FROM company_dim
),
sector_dim AS (
    SELECT CAST(row_number() OVER (ORDER BY sector_name) AS BIGINT) AS sector_id,
           sector_name,
           CAST(NULL AS VARCHAR) AS sector_description
    FROM (SELECT DISTINCT sector AS sector_name FROM company_profiles WHERE sector IS NOT NULL)
),
industry_dim AS (
    SELECT CAST(row_number() OVER (ORDER BY industry_name) AS BIGINT) AS industry_id,
           industry_name, sector_id
    FROM (
        SELECT p.industry AS industry_name, min(s.sector_id) AS sector_id
        FROM company_profiles p JOIN sector_dim s ON p.sector = s.sector_name
        WHERE p.industry IS NOT NULL
        GROUP BY p.industry
    )
),
exact_candidates AS (
    SELECT p.long_name, min(i.industry_id) AS industry_id
    FROM company_profiles p JOIN industry_dim i ON i.industry_name = p.industry
    WHERE p.long_name IS NOT NULL
    GROUP BY p.long_name
),
linked_exact AS (
    SELECT c.company_id,
           CASE WHEN e.long_name IS NOT NULL THEN e.industry_id ELSE c.industry_id END AS industry_id,
           c.symbol, c.short_name, c.long_name, c.sector, c.industry, c.exchange,
           c.headquarters, c.full_time_employees, c.business_summary
    FROM cleaned c LEFT JOIN exact_candidates e ON e.long_name = c.long_name
),
normalized_candidates AS (
    SELECT upper(trim(p.long_name)) AS norm_long, min(i.industry_id) AS industry_id
    FROM company_profiles p
    JOIN industry_dim i ON upper(trim(i.industry_name)) = upper(trim(p.industry))
    WHERE p.long_name IS NOT NULL
    GROUP BY upper(trim(p.long_name))
),
linked AS (
    SELECT c.company_id,
           CASE WHEN n.norm_long IS NOT NULL THEN n.industry_id ELSE c.industry_id END AS industry_id,
           c.symbol, c.short_name, c.long_name, c.sector, c.industry, c.exchange,
           c.headquarters, c.full_time_employees, c.business_summary
    FROM linked_exact c LEFT JOIN normalized_candidates n ON n.norm_long = upper(trim(c.long_name))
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
fact AS (
    SELECT CAST(row_number() OVER (ORDER BY c.company_id, l.location_id) AS BIGINT) AS fact_id,
           c.company_id, l.location_id AS state_id
    FROM company_profiles p
    JOIN company_dim c ON c.symbol = p.symbol
    JOIN location_dim l ON l.state_area = p.city AND l.date = DATE '1976-01-01'
)
SELECT 'company_dim.industry_id' AS fk_name, company_id AS child_key, industry_id AS orphan_value
FROM linked c
WHERE industry_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM industry_dim i WHERE i.industry_id = c.industry_id)
UNION ALL
SELECT 'industry_dim.sector_id', industry_id, sector_id
FROM industry_dim i
WHERE sector_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM sector_dim s WHERE s.sector_id = i.sector_id)
UNION ALL
SELECT 'company_unemployment_fact.company_id', fact_id, company_id
FROM fact f
WHERE company_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM company_dim c WHERE c.company_id = f.company_id)
UNION ALL
SELECT 'company_unemployment_fact.state_id', fact_id, state_id
FROM fact f
WHERE state_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM location_dim l WHERE l.location_id = f.state_id)
