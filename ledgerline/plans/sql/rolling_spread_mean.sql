-- over snapshots
SELECT o.snapshot_id, o.book, o.orderbook_timestamp, o.spread, count(*) AS window_observations, avg(p.spread) AS mean_spread_60s FROM obs o JOIN obs p ON p.book = o.book AND p.orderbook_timestamp <= o.orderbook_timestamp AND p.orderbook_timestamp > o.orderbook_timestamp - INTERVAL 60 SECOND GROUP BY o.snapshot_id, o.book, o.orderbook_timestamp, o.spread
