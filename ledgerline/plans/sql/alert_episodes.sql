-- over snapshots
, t AS (SELECT * FROM (VALUES (1.0::DOUBLE), (0.5::DOUBLE), (0.1::DOUBLE)) v(threshold)), r AS (SELECT o.*, t.threshold, row_number() OVER (PARTITION BY o.book, t.threshold ORDER BY o.orderbook_timestamp, o.sequence, o.snapshot_id) AS n_all, o.spread > t.threshold AS up FROM obs o, t), u AS (SELECT *, n_all - row_number() OVER (PARTITION BY book, threshold ORDER BY orderbook_timestamp, sequence, snapshot_id) AS island FROM r WHERE up) SELECT book, threshold, arg_min(snapshot_id, n_all) AS first_snapshot_id, min(orderbook_timestamp) AS start_time, max(orderbook_timestamp) AS end_time, count(*) AS observations, max(spread) AS max_spread FROM u GROUP BY book, threshold, island
