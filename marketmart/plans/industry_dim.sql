-- industry_dim: reference statement of the query's result, for DuckDB over the raw tables.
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
)
SELECT industry_id, industry_name, sector_id FROM industry_dim
