-- company_scd2_history: reference statement of the query's result, for DuckDB over the raw tables.
WITH first_versions AS (
    SELECT CAST(row_number() OVER (ORDER BY symbol) AS BIGINT) AS version_id, symbol,
           city AS headquarters, exchange, sector, industry, full_time_employees,
           profile_date AS valid_from
    FROM company_profiles
),
messages AS (
    SELECT u.symbol, u.city AS headquarters, u.exchange, u.sector, u.industry, u.full_time_employees,
           u.effective_date AS valid_from
    FROM profile_updates u JOIN first_versions f ON f.symbol = u.symbol
    WHERE u.effective_date > f.valid_from
    QUALIFY row_number() OVER (PARTITION BY u.symbol, u.effective_date
                               ORDER BY u.received_at DESC, u.update_id DESC) = 1
),
steps AS (
    SELECT version_id, symbol, headquarters, exchange, sector, industry, full_time_employees, valid_from
    FROM first_versions
    UNION ALL
    SELECT NULL, symbol, headquarters, exchange, sector, industry, full_time_employees, valid_from
    FROM messages
),
flagged AS (
    SELECT *,
           version_id IS NOT NULL OR NOT (
               headquarters IS NOT DISTINCT FROM lag(headquarters) OVER w
               AND exchange IS NOT DISTINCT FROM lag(exchange) OVER w
               AND sector IS NOT DISTINCT FROM lag(sector) OVER w
               AND industry IS NOT DISTINCT FROM lag(industry) OVER w
               AND full_time_employees IS NOT DISTINCT FROM lag(full_time_employees) OVER w
           ) AS is_change
    FROM steps
    WINDOW w AS (PARTITION BY symbol ORDER BY valid_from)
),
versions AS (
    SELECT *, lead(valid_from) OVER (PARTITION BY symbol ORDER BY valid_from) AS next_from
    FROM flagged WHERE is_change
),
keyed AS (
    SELECT version_id, symbol, headquarters, exchange, sector, industry, full_time_employees, valid_from, next_from
    FROM versions WHERE version_id IS NOT NULL
    UNION ALL
    SELECT CAST((SELECT max(version_id) FROM first_versions)
                + row_number() OVER (ORDER BY symbol, valid_from) AS BIGINT),
           symbol, headquarters, exchange, sector, industry, full_time_employees, valid_from, next_from
    FROM versions WHERE version_id IS NULL
)
SELECT version_id, symbol, headquarters, exchange, sector, industry, full_time_employees, valid_from,
       coalesce(next_from, DATE '9999-12-31') AS valid_to,
       next_from IS NULL AS is_current
FROM keyed
