-- over snapshots
SELECT snapshot_id, book, CAST(orderbook_timestamp AT TIME ZONE 'UTC' AS DATE) AS date, rn AS row_number, (rn - 1) // 600 AS batch FROM (SELECT *, row_number() OVER (PARTITION BY book, CAST(orderbook_timestamp AT TIME ZONE 'UTC' AS DATE) ORDER BY orderbook_timestamp, sequence, snapshot_id) AS rn FROM obs)
