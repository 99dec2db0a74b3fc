-- over snapshots
SELECT book, CAST(hour(orderbook_timestamp AT TIME ZONE 'UTC') AS INTEGER) AS hour, count(DISTINCT CAST(orderbook_timestamp AT TIME ZONE 'UTC' AS DATE)) AS days, count(*) AS observations, avg(spread) AS avg_spread, min(spread) AS min_spread, max(spread) AS max_spread FROM obs GROUP BY 1, 2
