-- trading_calendar: reference statement of the query's result, for DuckDB over the raw tables.
WITH parsed AS (
    SELECT *, CAST(try_strptime(trade_date, '%Y-%m-%d') AS DATE) AS day
    FROM stock_prices WHERE regexp_full_match(trade_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
),
prices AS (
    SELECT symbol, day, CASE WHEN volume >= 0 THEN volume END AS volume FROM parsed WHERE day IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol, day ORDER BY ingested_at DESC) = 1
),
traded AS (SELECT day, count(*) AS tickers, CAST(sum(volume) AS BIGINT) AS total_volume FROM prices GROUP BY day),
calendar AS (SELECT CAST(unnest(generate_series(DATE '2000-01-01', DATE '2030-12-31', INTERVAL 1 DAY)) AS DATE) AS date)
SELECT date - DATE '2000-01-01' + 1 AS time_id, date, year(date) AS year, month(date) AS month, day(date) AS day, quarter(date) AS quarter,
       week(date) AS week_of_year, dayofweek(date) AS day_of_week, rpad(monthname(date), 9, ' ') AS month_name, rpad(dayname(date), 9, ' ') AS day_name,
       dayofweek(date) IN (0, 6) AS is_weekend, coalesce(t.tickers, 0) AS tickers, t.total_volume
FROM calendar LEFT JOIN traded t ON t.day = date
