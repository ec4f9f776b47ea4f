-- add_average_daily_volume: reference statement of the query's result, for DuckDB over the raw tables.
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
fact AS (
    SELECT CAST(row_number() OVER (ORDER BY p.trade_date, p.symbol) AS BIGINT) AS fact_id,
           p.symbol, array_to_string(list_transform(regexp_extract_all(lower(trim(c.long_name)), '[\p{L}\p{N}]+|[^\p{L}\p{N}]+'), lambda w: upper(substring(w, 1, 1)) || substring(w, 2)), '') AS long_name, p.trade_date AS date,
           p.open AS opening_price, p.close AS closing_price, p.close - p.open AS price_change,
           CASE WHEN abs((p.close - p.open) * 100.0 / nullif(p.open, 0)) < 1e15 THEN CAST(round(CAST((p.close - p.open) * 100.0 / nullif(p.open, 0) AS DECIMAL(28,12)), 2) AS DOUBLE) ELSE round((p.close - p.open) * 100.0 / nullif(p.open, 0), 2) END AS price_change_pct,
           p.volume
    FROM prices p JOIN company_profiles c ON c.symbol = p.symbol
    WHERE p.trade_date BETWEEN DATE '2000-01-01' AND DATE '2030-12-31'
),
vstats AS (
    SELECT symbol,
           CAST(round(CAST(avg(volume) AS DECIMAL(28,12)), 0) AS BIGINT) AS average_daily_volume,
           CAST(sum(CASE WHEN volume IS NOT NULL AND opening_price IS NOT NULL
                         THEN CAST(volume AS DOUBLE) * opening_price END) AS DOUBLE)
               / nullif(CAST(sum(volume) AS DOUBLE), 0) AS vwap
    FROM fact GROUP BY symbol
)
SELECT f.fact_id, f.symbol, f.long_name, f.date, f.opening_price, f.closing_price, f.price_change,
       f.price_change_pct, f.volume, v.average_daily_volume
FROM fact f JOIN vstats v ON v.symbol = f.symbol
