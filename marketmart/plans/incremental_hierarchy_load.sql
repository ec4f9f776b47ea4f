-- incremental_hierarchy_load: reference statement of the query's result, for DuckDB over the raw tables.
WITH sector_dim AS (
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
new_sectors AS (
    SELECT CAST((SELECT coalesce(max(sector_id), 0) FROM sector_dim)
                + row_number() OVER (ORDER BY sector_name) AS BIGINT) AS sector_id,
           sector_name
    FROM (
        SELECT DISTINCT sector AS sector_name FROM profile_updates
        WHERE sector IS NOT NULL AND sector NOT IN (SELECT sector_name FROM sector_dim)
    )
),
all_sectors AS (
    SELECT sector_id, sector_name FROM sector_dim
    UNION ALL
    SELECT sector_id, sector_name FROM new_sectors
),
new_industries AS (
    SELECT CAST((SELECT coalesce(max(industry_id), 0) FROM industry_dim)
                + row_number() OVER (ORDER BY industry_name) AS BIGINT) AS industry_id,
           industry_name, sector_id
    FROM (
        SELECT u.industry AS industry_name, min(s.sector_id) AS sector_id
        FROM profile_updates u JOIN all_sectors s ON s.sector_name = u.sector
        WHERE u.industry IS NOT NULL
          AND u.industry NOT IN (SELECT industry_name FROM industry_dim)
        GROUP BY u.industry
    )
)
SELECT 'sector' AS kind, sector_id AS id, sector_name AS name, CAST(NULL AS BIGINT) AS sector_id
FROM all_sectors
UNION ALL
SELECT 'industry', industry_id, industry_name, sector_id FROM industry_dim
UNION ALL
SELECT 'industry', industry_id, industry_name, sector_id FROM new_industries
