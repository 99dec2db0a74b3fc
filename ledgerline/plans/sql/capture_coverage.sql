-- over snapshots
SELECT book, CAST(orderbook_timestamp AT TIME ZONE 'UTC' AS DATE) AS date, CAST(hour(orderbook_timestamp AT TIME ZONE 'UTC') AS INTEGER) AS hour, count(*) AS observations, count(DISTINCT date_trunc('second', orderbook_timestamp)) AS seconds, count(DISTINCT date_trunc('second', orderbook_timestamp)) / 3600.0 AS coverage FROM obs GROUP BY 1, 2, 3
