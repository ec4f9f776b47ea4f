-- clean_company_names: reference statement of the query's result, for DuckDB over the raw tables.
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
)
SELECT company_id, industry_id, symbol, short_name, long_name, sector, industry, exchange, headquarters, full_time_employees, business_summary FROM cleaned
