-- price_event_scd2_apply: reference statement of the query's result, for DuckDB over the raw tables.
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
base_parsed AS (
    SELECT symbol, CASE WHEN regexp_full_match(trade_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trade_date, '%Y-%m-%d') AS DATE) END AS trade_date,
           open, high, low, close, adj_close, volume, ingested_at
    FROM stock_prices
    WHERE ingested_at < TIMESTAMPTZ '2020-01-01 00:00:00+00'
),
base_latest AS (
    SELECT * FROM base_parsed
    WHERE trade_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY ingested_at DESC) = 1
),
base_prices AS (
    SELECT symbol, trade_date,
           CASE WHEN NOT isnan(open) THEN open END AS open,
           CASE WHEN NOT isnan(high) THEN high END AS high,
           CASE WHEN NOT isnan(low) THEN low END AS low,
           CASE WHEN NOT isnan(close) THEN close END AS close,
           CASE WHEN NOT isnan(adj_close) THEN adj_close END AS adj_close,
           CASE WHEN volume >= 0 THEN volume END AS volume,
           ingested_at
    FROM base_latest
),
base_events AS (
    SELECT trade_date AS event_date, symbol AS event_name,
           'Significant Price Change' AS event_type,
           'A significant change in closing price compared to opening price.' AS event_description,
           CASE WHEN abs(close - open) / open > 0.05 THEN 'High Impact' ELSE 'Moderate Impact' END AS impact,
           open AS open_price, close AS close_price, abs(close - open) AS absolute_change
    FROM base_prices
    WHERE open IS NOT NULL AND close IS NOT NULL AND open <> 0 AND abs(close - open) / open > 0.005
),
base_dim AS (
    SELECT CAST(row_number() OVER (ORDER BY event_name, event_date) AS BIGINT) AS event_id, *
    FROM base_events
),
joined AS (
    SELECT b.event_id, coalesce(b.event_name, n.event_name) AS event_name,
           coalesce(b.event_date, n.event_date) AS event_date,
           b.impact, b.open_price, b.close_price, b.absolute_change,
           n.impact AS new_impact, n.open_price AS new_open, n.close_price AS new_close,
           n.absolute_change AS new_change,
           b.event_name IS NOT NULL AS in_base, n.event_name IS NOT NULL AS in_new,
           b.impact IS NOT DISTINCT FROM n.impact AND b.open_price IS NOT DISTINCT FROM n.open_price
               AND b.close_price IS NOT DISTINCT FROM n.close_price
               AND b.absolute_change IS NOT DISTINCT FROM n.absolute_change AS same
    FROM base_dim b FULL OUTER JOIN events n
      ON n.event_name = b.event_name AND n.event_date = b.event_date
)
SELECT event_id, event_name, event_date, impact, open_price, close_price, absolute_change,
       DATE '1998-01-01' AS valid_from,
       CASE WHEN in_new AND same THEN DATE '9999-12-31' ELSE DATE '2020-01-01' END AS valid_to,
       in_new AND same AS is_current
FROM joined WHERE in_base
UNION ALL
SELECT CAST(coalesce((SELECT max(event_id) FROM base_dim), 0)
            + row_number() OVER (ORDER BY event_name, event_date) AS BIGINT),
       event_name, event_date, new_impact, new_open, new_close, new_change,
       DATE '2020-01-01', DATE '9999-12-31', true
FROM joined WHERE in_new AND NOT (in_base AND same)
