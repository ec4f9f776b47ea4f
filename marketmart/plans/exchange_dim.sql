-- exchange_dim: reference statement of the query's result, for DuckDB over the raw tables.
SELECT CAST(row_number() OVER (ORDER BY exchange) AS BIGINT) AS exchange_id,
       exchange AS exchange_name,
       substring(exchange, 1, 3) || '_Code' AS exchange_code,
       'NewYork' AS exchange_location,
       CAST(1993 AS INTEGER) AS established_year,
       'Unknown CEO' AS exchange_ceo,
       CAST(max(market_cap) AS BIGINT) AS market_cap,
       CAST(1 AS INTEGER) AS listed_companies,
       'http://www.example.com' AS website_url,
       'No Description Available' AS exchange_description
FROM company_profiles
WHERE exchange IS NOT NULL
GROUP BY exchange
