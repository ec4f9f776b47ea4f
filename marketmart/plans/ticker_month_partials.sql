-- ticker_month_partials: reference statement of the query's result, for DuckDB over the raw tables.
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
)
SELECT p.symbol, CAST(date_trunc('month', p.day) AS DATE) AS month_start, count(*) AS fact_rows, count(p.volume) AS volume_rows,
       CAST(sum(p.volume) AS BIGINT) AS total_volume, max(p.volume) AS max_volume, sum(CAST(p.volume AS DOUBLE) * p.open) AS weighted_sum
FROM prices p JOIN company_profiles c USING (symbol)
WHERE p.day BETWEEN DATE '2000-01-01' AND DATE '2030-12-31'
GROUP BY ALL
