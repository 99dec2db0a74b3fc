-- over snapshots
SELECT book, strftime(orderbook_timestamp AT TIME ZONE 'UTC', '%Y%m%d') AS date, strftime(orderbook_timestamp AT TIME ZONE 'UTC', '%H') AS hour, count(*) AS observations, min(spread) AS min_spread, max(spread) AS max_spread, avg(spread) AS avg_spread, count(*) FILTER (WHERE spread > 0.1) AS above_0_1, count(*) FILTER (WHERE spread > 0.5) AS above_0_5, count(*) FILTER (WHERE spread > 1.0) AS above_1_0 FROM obs GROUP BY 1, 2, 3
