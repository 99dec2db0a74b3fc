-- over snapshots
, lv AS (SELECT snapshot_id, 'bid' AS side, CAST(generate_subscripts(bids, 1) - 1 AS INTEGER) AS position, unnest(bids).price AS price FROM valid UNION ALL SELECT snapshot_id, 'ask', CAST(generate_subscripts(asks, 1) - 1 AS INTEGER), unnest(asks).price FROM valid) SELECT snapshot_id, side, position, price, CAST(row_number() OVER (PARTITION BY snapshot_id, side ORDER BY price DESC, position) AS INTEGER) AS rank FROM lv
