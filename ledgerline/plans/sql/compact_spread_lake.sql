-- over snapshots
SELECT book, strftime(orderbook_timestamp AT TIME ZONE 'UTC', '%Y%m%d') AS date, strftime(orderbook_timestamp AT TIME ZONE 'UTC', '%H') AS hour,
  count(*) AS rows, count(DISTINCT minute(orderbook_timestamp) // 10) AS files_before, 1::BIGINT AS files_after
FROM obs GROUP BY ALL
