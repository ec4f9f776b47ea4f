-- build_warehouse: reference statement of the query's result, for DuckDB over the raw tables.
WITH parsed AS (
    SELECT symbol, CASE WHEN regexp_full_match(trade_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trade_date, '%Y-%m-%d') AS DATE) END AS trade_date,
           open, high, low, close, adj_close, volume, ingested_at
    FROM stock_prices
),
latest AS (
    SELECT * FROM parsed
    WHERE trade_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY ingested_at DESC) = 1
),
prices AS (
    SELECT symbol, trade_date,
           CASE WHEN NOT isnan(open) THEN open END AS open,
           CASE WHEN NOT isnan(high) THEN high END AS high,
           CASE WHEN NOT isnan(low) THEN low END AS low,
           CASE WHEN NOT isnan(close) THEN close END AS close,
           CASE WHEN NOT isnan(adj_close) THEN adj_close END AS adj_close,
           CASE WHEN volume >= 0 THEN volume END AS volume,
           ingested_at
    FROM latest
),
events AS (
    SELECT trade_date AS event_date, symbol AS event_name,
           'Significant Price Change' AS event_type,
           'A significant change in closing price compared to opening price.' AS event_description,
           CASE WHEN abs(close - open) / open > 0.05 THEN 'High Impact' ELSE 'Moderate Impact' END AS impact,
           open AS open_price, close AS close_price, abs(close - open) AS absolute_change
    FROM prices
    WHERE open IS NOT NULL AND close IS NOT NULL AND open <> 0 AND abs(close - open) / open > 0.005
),
event_dim AS (
    SELECT CAST(row_number() OVER (ORDER BY event_name, event_date) AS BIGINT) AS event_id, *
    FROM events
),
labor AS (
    SELECT state_area, CASE WHEN regexp_full_match(report_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(report_date, '%Y-%m-%d') AS DATE) END AS report_date FROM labor_stats
)
SELECT 'company_dim' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM company_profiles
UNION ALL
SELECT 'time_dim', CAST(count(*) AS BIGINT)
FROM generate_series(DATE '2000-01-01', DATE '2030-12-31', INTERVAL 1 DAY)
UNION ALL
SELECT 'location_dim', CAST(count(*) AS BIGINT) FROM labor_stats
UNION ALL
SELECT 'state_labor_dim', CAST(count(*) AS BIGINT) FROM labor_stats
UNION ALL
SELECT 'economic_sector_dim', CAST(count(DISTINCT sector) AS BIGINT) FROM company_profiles
UNION ALL
SELECT 'exchange_dim', CAST(count(DISTINCT exchange) AS BIGINT) FROM company_profiles
UNION ALL
SELECT 'price_event_dim', CAST(count(*) AS BIGINT) FROM events
UNION ALL
SELECT 'risk_factor_dim', CAST(count(DISTINCT symbol) AS BIGINT) FROM prices
UNION ALL
SELECT 'sector_dim', CAST(count(DISTINCT sector) AS BIGINT) FROM company_profiles
UNION ALL
SELECT 'industry_dim', CAST(count(DISTINCT industry) AS BIGINT) FROM company_profiles
WHERE sector IS NOT NULL
UNION ALL
SELECT 'stock_performance_fact', CAST(count(*) AS BIGINT)
FROM prices p JOIN company_profiles c ON c.symbol = p.symbol
WHERE p.trade_date BETWEEN DATE '2000-01-01' AND DATE '2030-12-31'
UNION ALL
SELECT 'company_unemployment_fact', CAST(count(*) AS BIGINT)
FROM company_profiles p JOIN labor l ON l.state_area = p.city AND l.report_date = DATE '1976-01-01'
