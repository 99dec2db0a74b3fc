-- over snapshots
SELECT snapshot_id, book, updated_at AS orderbook_timestamp, best_bid FROM valid
