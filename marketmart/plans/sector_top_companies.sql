-- sector_top_companies: reference statement of the query's result, for DuckDB over the raw tables.
WITH top AS (
    SELECT sector, CAST(rn AS INTEGER) AS rn, symbol, short_name, market_cap, ebitda
    FROM (
        SELECT *, row_number() OVER (PARTITION BY sector ORDER BY market_cap DESC NULLS LAST, symbol) AS rn
        FROM company_profiles WHERE sector IS NOT NULL
    )
    WHERE rn <= 5
)
SELECT sector, rn, symbol, short_name, market_cap, ebitda FROM top
