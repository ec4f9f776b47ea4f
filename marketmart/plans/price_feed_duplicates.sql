-- price_feed_duplicates: reference statement of the query's result, for DuckDB over the raw tables.
WITH raw AS (
    SELECT symbol, CASE WHEN regexp_full_match(trade_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trade_date, '%Y-%m-%d') AS DATE) END AS trade_date, open, high, low, close, adj_close, volume, ingested_at
    FROM stock_prices
)
SELECT symbol, trade_date,
       CAST(count(*) AS BIGINT) AS raw_rows,
       CAST(count(DISTINCT ingested_at) AS BIGINT) AS versions,
       min(ingested_at) AS first_ingested_at,
       max(ingested_at) AS last_ingested_at,
       count(DISTINCT row(open, high, low, close, adj_close, volume)) > 1 AS revised
FROM raw
WHERE trade_date IS NOT NULL
GROUP BY symbol, trade_date
HAVING count(*) > 1
