-- dropped_price_rows_audit: reference statement of the query's result, for DuckDB over the raw tables.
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
)
SELECT p.symbol, p.trade_date,
       CASE WHEN c.symbol IS NULL THEN 'unknown_symbol' ELSE 'outside_calendar' END AS reason
FROM prices p LEFT JOIN company_profiles c ON c.symbol = p.symbol
WHERE c.symbol IS NULL OR p.trade_date NOT BETWEEN DATE '2000-01-01' AND DATE '2030-12-31'
