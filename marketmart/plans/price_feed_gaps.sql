-- price_feed_gaps: reference statement of the query's result, for DuckDB over the raw tables.
WITH rows AS (
    SELECT DISTINCT symbol, CAST(try_strptime(trade_date, '%Y-%m-%d') AS DATE) AS day
    FROM stock_prices WHERE regexp_full_match(trade_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
),
present AS (SELECT symbol, day FROM rows WHERE day IS NOT NULL),
spans AS (SELECT symbol, min(day) AS first_day, max(day) AS last_day FROM present GROUP BY symbol),
trading AS (
    SELECT p.day, row_number() OVER (ORDER BY p.day) AS number
    FROM (SELECT day, count(*) AS n FROM present GROUP BY day) p
    WHERE 2 * p.n >= (SELECT count(*) FROM spans s WHERE p.day BETWEEN s.first_day AND s.last_day)
),
missing AS (
    SELECT s.symbol, t.day, t.number - row_number() OVER (PARTITION BY s.symbol ORDER BY t.day) AS gap
    FROM spans s JOIN trading t ON t.day BETWEEN s.first_day AND s.last_day
    ANTI JOIN present p ON p.symbol = s.symbol AND p.day = t.day
)
SELECT symbol, min(day) AS gap_start, max(day) AS gap_end, count(*) AS missing_days
FROM missing GROUP BY symbol, gap
