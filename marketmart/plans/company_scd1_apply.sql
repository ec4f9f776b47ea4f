-- company_scd1_apply: reference statement of the query's result, for DuckDB over the raw tables.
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
winner AS (
    SELECT * FROM profile_updates
    WHERE symbol IN (SELECT symbol FROM company_profiles)
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY effective_date DESC, received_at DESC, update_id DESC) = 1
)
SELECT c.company_id, c.industry_id, c.symbol, c.short_name, c.long_name,
       CASE WHEN w.symbol IS NOT NULL THEN w.sector ELSE c.sector END AS sector,
       CASE WHEN w.symbol IS NOT NULL THEN w.industry ELSE c.industry END AS industry,
       CASE WHEN w.symbol IS NOT NULL THEN w.exchange ELSE c.exchange END AS exchange,
       CASE WHEN w.symbol IS NOT NULL THEN w.city ELSE c.headquarters END AS headquarters,
       CASE WHEN w.symbol IS NOT NULL THEN w.full_time_employees ELSE c.full_time_employees END
           AS full_time_employees,
       c.business_summary
FROM linked c LEFT JOIN winner w ON w.symbol = c.symbol
