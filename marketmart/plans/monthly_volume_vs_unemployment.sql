-- monthly_volume_vs_unemployment: reference statement of the query's result, for DuckDB over the raw tables.
WITH parsed AS (
    SELECT symbol,
           CASE WHEN regexp_full_match(trade_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(trade_date, '%Y-%m-%d') AS DATE) END AS trade_date,
           volume, ingested_at
    FROM stock_prices
),
latest AS (
    SELECT * FROM parsed
    WHERE trade_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY ingested_at DESC) = 1
),
fact AS (
    SELECT l.trade_date AS date, CASE WHEN l.volume >= 0 THEN l.volume END AS volume
    FROM latest l JOIN company_profiles c ON c.symbol = l.symbol
    WHERE l.trade_date BETWEEN DATE '2000-01-01' AND DATE '2030-12-31'
),
volume AS (
    SELECT CAST(date_trunc('month', date) AS DATE) AS month_start,
           CAST(sum(volume) AS BIGINT) AS total_volume,
           CAST(count(*) AS BIGINT) AS ticker_days
    FROM fact GROUP BY 1
),
labor AS (
    SELECT state_area, unemployment_rate,
           CASE WHEN regexp_full_match(report_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(report_date, '%Y-%m-%d') AS DATE) END AS report_date
    FROM labor_stats
),
rates AS (
    SELECT CAST(date_trunc('month', report_date) AS DATE) AS month_start,
           avg(unemployment_rate) AS mean_unemployment_rate,
           CAST(count(DISTINCT state_area) AS BIGINT) AS reporting_areas
    FROM labor WHERE report_date IS NOT NULL GROUP BY 1
)
SELECT v.month_start, v.total_volume, v.ticker_days, r.mean_unemployment_rate,
       CAST(coalesce(r.reporting_areas, 0) AS BIGINT) AS reporting_areas
FROM volume v LEFT JOIN rates r ON r.month_start = v.month_start
