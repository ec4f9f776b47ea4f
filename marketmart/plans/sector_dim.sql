-- sector_dim: reference statement of the query's result, for DuckDB over the raw tables.
WITH sector_dim AS (
    SELECT CAST(row_number() OVER (ORDER BY sector_name) AS BIGINT) AS sector_id,
           sector_name,
           CAST(NULL AS VARCHAR) AS sector_description
    FROM (SELECT DISTINCT sector AS sector_name FROM company_profiles WHERE sector IS NOT NULL)
)
SELECT sector_id, sector_name, sector_description FROM sector_dim
