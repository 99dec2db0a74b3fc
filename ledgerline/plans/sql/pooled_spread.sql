-- over snapshots
, n AS (SELECT *, CAST(updated_at AT TIME ZONE 'UTC' AS DATE) AS date, (row_number() OVER (PARTITION BY book, CAST(updated_at AT TIME ZONE 'UTC' AS DATE) ORDER BY updated_at, sequence, snapshot_id) - 1) // 600 AS batch FROM valid), g AS (SELECT book, date, batch, count(*) AS snapshots, min(updated_at) AS orderbook_timestamp, max(best_bid) AS bid, min(best_ask) AS ask FROM n GROUP BY book, date, batch) SELECT *, CASE WHEN ask <> 0 THEN (ask - bid) * 100 / ask END AS spread FROM g
