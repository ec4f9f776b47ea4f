-- price_quarantine: reference statement of the query's result, for DuckDB over the raw tables.
SELECT symbol, trade_date AS trade_date_text, ingested_at, source_file,
       'invalid_trade_date' AS reason
FROM stock_prices
WHERE (CASE WHEN regexp_full_match(trade_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trade_date, '%Y-%m-%d') AS DATE) END) IS NULL
