-- over snapshots
SELECT snapshot_id, book, orderbook_timestamp, sequence, bid, ask, spread, second FROM (SELECT *, date_trunc('second', orderbook_timestamp) AS second, row_number() OVER (PARTITION BY book, date_trunc('second', orderbook_timestamp) ORDER BY sequence DESC, snapshot_id DESC) AS rn FROM obs) WHERE rn = 1
