-- fact_unemployment_asof: reference statement of the query's result, for DuckDB over the raw tables.
WITH parsed AS (
    SELECT *, CASE WHEN regexp_full_match(trade_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                   THEN CAST(try_strptime(trade_date, '%Y-%m-%d') AS DATE) END AS day
    FROM stock_prices
),
prices AS (
    SELECT symbol, day, CASE WHEN NOT isnan(open) THEN open END AS open, CASE WHEN NOT isnan(close) THEN close END AS close,
           CASE WHEN volume >= 0 THEN volume END AS volume
    FROM parsed WHERE day IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol, day ORDER BY ingested_at DESC) = 1
),
reports AS (
    SELECT DISTINCT fips_code, CAST(try_strptime(report_date, '%Y-%m-%d') AS DATE) AS report_day, unemployment_rate AS rate
    FROM labor_stats
    WHERE regexp_full_match(report_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND NOT isnan(unemployment_rate)
),
rates AS (
    SELECT fips_code, report_day, CAST(round(CAST(avg(rate) AS DECIMAL(28,12)), 2) AS DECIMAL(5,2)) AS rate
    FROM reports WHERE report_day IS NOT NULL GROUP BY ALL
),
fact AS (
    SELECT p.symbol, p.day, p.close, p.volume, r.state_fips,
           round(CAST((p.close - p.open) * 100.0 / nullif(p.open, 0) AS DECIMAL(28,12)), 2) AS pct
    FROM prices p JOIN company_profiles c USING (symbol) LEFT JOIN region_codes r ON r.region_code = c.state
    WHERE p.day BETWEEN DATE '2000-01-01' AND DATE '2030-12-31'
)
SELECT f.symbol, f.day AS date, f.close AS closing_price, CAST(f.pct AS DOUBLE) AS price_change_pct, f.volume, f.state_fips,
       r.report_day AS rate_date, r.rate AS unemployment_rate
FROM fact f ASOF LEFT JOIN rates r ON f.state_fips = r.fips_code AND f.day >= r.report_day
