-- company_bitemporal_history: reference statement of the query's result, for DuckDB over the raw tables.
-- The history is computed again for every instant at which a message of the company arrived.
WITH profiles AS (
    SELECT symbol, profile_date, CAST(profile_date AS TIMESTAMP) AT TIME ZONE 'UTC' AS known,
           {'headquarters': city, 'exchange': exchange, 'sector': sector, 'industry': industry, 'full_time_employees': full_time_employees} AS attributes
    FROM company_profiles
),
changes AS (
    SELECT symbol, profile_date AS day, known, known AS received_at, 0 AS update_id, attributes FROM profiles
    UNION ALL
    SELECT u.symbol, u.effective_date, greatest(u.received_at, p.known), u.received_at, u.update_id,
           {'headquarters': u.city, 'exchange': u.exchange, 'sector': u.sector, 'industry': u.industry, 'full_time_employees': u.full_time_employees}
    FROM (SELECT DISTINCT * FROM profile_updates) u JOIN profiles p USING (symbol) WHERE u.effective_date > p.profile_date
),
instants AS (
    SELECT symbol, known AS instant, row_number() OVER (PARTITION BY symbol ORDER BY known) AS number,
           lead(known) OVER (PARTITION BY symbol ORDER BY known) AS next_instant
    FROM (SELECT DISTINCT symbol, known FROM changes)
),
states AS (
    SELECT c.symbol, i.number, i.instant, i.next_instant, c.day, c.attributes
    FROM changes c JOIN instants i ON i.symbol = c.symbol AND c.known <= i.instant
    QUALIFY row_number() OVER (PARTITION BY c.symbol, i.number, c.day ORDER BY c.received_at DESC, c.update_id DESC) = 1
),
starts AS (
    SELECT * FROM states
    WINDOW w AS (PARTITION BY symbol, number ORDER BY day)
    QUALIFY row_number() OVER w = 1 OR attributes IS DISTINCT FROM lag(attributes) OVER w
),
versions AS (
    SELECT *, coalesce(lead(day) OVER (PARTITION BY symbol, number ORDER BY day), DATE '9999-12-31') AS day_after FROM starts
),
spans AS (
    SELECT *, number - row_number() OVER (PARTITION BY symbol, day, day_after, attributes ORDER BY number) AS span FROM versions
)
SELECT symbol, day AS valid_from, day_after AS valid_to, min(instant) AS known_from, CASE WHEN count(next_instant) = count(*) THEN max(next_instant) END AS known_to,
       attributes.headquarters, attributes.exchange, attributes.sector, attributes.industry, attributes.full_time_employees
FROM spans GROUP BY symbol, day, day_after, attributes, span
