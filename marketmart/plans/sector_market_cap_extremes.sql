-- sector_market_cap_extremes: reference statement of the query's result, for DuckDB over the raw tables.
WITH totals AS (
    SELECT sector, CAST(sum(market_cap) AS BIGINT) AS total_market_cap
    FROM company_profiles WHERE sector IS NOT NULL GROUP BY sector
)
SELECT sector, total_market_cap,
       coalesce(total_market_cap = (SELECT max(total_market_cap) FROM totals), false) AS is_highest,
       coalesce(total_market_cap = (SELECT min(total_market_cap) FROM totals), false) AS is_lowest
FROM totals
