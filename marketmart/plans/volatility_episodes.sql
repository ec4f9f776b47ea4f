-- volatility_episodes: reference statement of the query's result, for DuckDB over the raw tables.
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
moves AS (
    SELECT symbol, day, abs(close - open) / nullif(open, 0) AS move, coalesce(move > 0.005, false) AS event FROM prices
),
runs AS (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY day) - row_number() OVER (PARTITION BY symbol, event ORDER BY day) AS run
    FROM moves
)
SELECT symbol, min(day) AS start_date, max(day) AS end_date, count(*) AS event_days, arg_min(day, (-move, day)) AS peak_date,
       max(move) AS peak_move, CASE WHEN max(move) > 0.05 THEN 'High Impact' ELSE 'Moderate Impact' END AS impact
FROM runs WHERE event GROUP BY symbol, run
