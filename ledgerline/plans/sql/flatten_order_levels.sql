-- over snapshots
SELECT snapshot_id, book, updated_at AS orderbook_timestamp, 'bid' AS side, CAST(generate_subscripts(bids, 1) - 1 AS INTEGER) AS position, unnest(bids).price AS price, unnest(bids).amount AS amount FROM valid UNION ALL SELECT snapshot_id, book, updated_at, 'ask', CAST(generate_subscripts(asks, 1) - 1 AS INTEGER), unnest(asks).price, unnest(asks).amount FROM valid
