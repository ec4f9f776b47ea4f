-- state_market_panel: reference statement of the query's result, for DuckDB over the raw tables.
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
    SELECT fips_code, date_trunc('month', report_day) AS month, avg(DISTINCT rate) AS rate
    FROM reports WHERE report_day IS NOT NULL GROUP BY ALL
),
closes AS (
    SELECT *, last_value(close IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous
    FROM prices
),
returns AS (
    SELECT r.state_fips, date_trunc('month', c.day) AS month, c.symbol, c.close / nullif(c.previous, 0) - 1 AS change
    FROM closes c JOIN company_profiles p USING (symbol) JOIN region_codes r ON r.region_code = p.state
    WHERE r.state_fips IS NOT NULL
),
market AS (
    SELECT state_fips, month, count(DISTINCT symbol) AS companies, avg(change) AS state_return
    FROM returns WHERE change IS NOT NULL GROUP BY ALL
)
SELECT m.state_fips, CAST(m.month AS DATE) AS month_start, m.companies, m.state_return, a.rate AS unemployment_rate, b.rate - a.rate AS next_year_change
FROM market m
LEFT JOIN rates a ON a.fips_code = m.state_fips AND a.month = m.month
LEFT JOIN rates b ON b.fips_code = m.state_fips AND b.month = m.month + INTERVAL 1 YEAR
