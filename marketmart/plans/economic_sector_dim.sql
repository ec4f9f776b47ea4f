-- economic_sector_dim: reference statement of the query's result, for DuckDB over the raw tables.
WITH top AS (
    SELECT sector, CAST(rn AS INTEGER) AS rn, symbol, short_name, market_cap, ebitda
    FROM (
        SELECT *, row_number() OVER (PARTITION BY sector ORDER BY market_cap DESC NULLS LAST, symbol) AS rn
        FROM company_profiles WHERE sector IS NOT NULL
    )
    WHERE rn <= 5
),
summary AS (
    SELECT sector AS sector_name,
           string_agg(short_name, ', ' ORDER BY rn) AS key_companies,
           CAST(avg(market_cap) AS DOUBLE) AS average_market_cap,
           CAST(avg(ebitda) AS DOUBLE) AS average_ebitda,
           CAST(count(*) AS BIGINT) AS companies_in_sector,
           'SC-' || substring(sector, 1, 3) || '-' || min(symbol) AS sector_code,
           'Primary industries for ' || sector AS primary_industries,
           CASE sector WHEN 'Technology' THEN 'Federal Communications Commission (FCC)'
                       WHEN 'Healthcare' THEN 'Food and Drug Administration (FDA)'
                       ELSE 'Generic Regulatory Body' END AS regulatory_body,
           'High volume transactions and major market player' AS economic_impact,
           'Significant employment provider in various regions' AS employment_impact
    FROM top
    GROUP BY sector
)
SELECT CAST(row_number() OVER (ORDER BY sector_name) AS BIGINT) AS sector_id,
       sector_name,
       'Description of ' || sector_name AS sector_description,
       sector_code,
       CASE WHEN average_market_cap > 1e12 THEN 'High Impact'
            WHEN average_market_cap BETWEEN 1e11 AND 1e12 THEN 'Medium Impact'
            ELSE 'Low Impact' END AS sector_impact,
       primary_industries, regulatory_body, economic_impact, key_companies,
       average_market_cap, average_ebitda, employment_impact
FROM summary
