-- refresh_risk_sectors: reference statement of the query's result, for DuckDB over the raw tables.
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
stats AS (
    SELECT symbol, stddev_samp(close - open) AS sd, avg(close) AS mean_close
    FROM prices GROUP BY symbol
),
risk AS (
    SELECT CAST(row_number() OVER (ORDER BY s.symbol) AS BIGINT) AS risk_id,
           s.symbol,
           'Volatility' AS risk_type,
           'Risk associated with high price fluctuations.' AS risk_description,
           CASE WHEN s.sd / nullif(s.mean_close, 0) > 0.02 THEN 'High'
                WHEN s.sd / nullif(s.mean_close, 0) > 0.01 THEN 'Moderate'
                ELSE 'Low' END AS risk_level,
           p.sector AS related_sector,
           'High volatility indicates higher risk but also potential for higher returns.' AS impact_description,
           s.sd / nullif(s.mean_close, 0) AS volatility
    FROM stats s LEFT JOIN company_profiles p ON p.symbol = s.symbol
),
winner AS (
    SELECT * FROM profile_updates
    WHERE symbol IN (SELECT symbol FROM company_profiles)
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY effective_date DESC, received_at DESC, update_id DESC) = 1
)
SELECT r.risk_id, r.symbol, r.risk_type, r.risk_description, r.risk_level,
       CASE WHEN r.risk_type = 'Volatility'
                 AND r.symbol IN (SELECT symbol FROM prices)
                 AND c.symbol IS NOT NULL
            THEN CASE WHEN w.symbol IS NOT NULL THEN w.sector ELSE c.sector END
            ELSE r.related_sector END AS related_sector,
       r.impact_description, r.volatility
FROM risk r
LEFT JOIN company_profiles c ON c.symbol = r.symbol
LEFT JOIN winner w ON w.symbol = r.symbol
