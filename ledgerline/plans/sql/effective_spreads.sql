-- over snapshots
, offers AS (
  SELECT snapshot_id, 1 AS side, unnest(asks, recursive := true) FROM valid
  UNION ALL SELECT snapshot_id, -1, unnest(bids, recursive := true) FROM valid
),
queued AS (
  SELECT *, coalesce(sum(amount) OVER (PARTITION BY snapshot_id, side ORDER BY side * price, amount
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS ahead,
    side * min(side * price) OVER (PARTITION BY snapshot_id, side) AS best
  FROM offers WHERE amount > 0
),
sizes AS (SELECT unnest([1.0, 10.0, 100.0])::DOUBLE AS size),
filled AS (
  SELECT snapshot_id, size, side, any_value(best) + sum((price - best) * greatest(0, least(amount, size - ahead))) / size AS price
  FROM queued, sizes GROUP BY snapshot_id, size, side HAVING sum(amount) >= size - 1e-9
)
SELECT o.snapshot_id, book, orderbook_timestamp, s.size, b.price AS buy_price, l.price AS sell_price,
  CASE WHEN b.price <> 0 THEN (b.price - l.price) * 100 / b.price END AS effective_spread
FROM obs o CROSS JOIN sizes s
LEFT JOIN filled b ON b.snapshot_id = o.snapshot_id AND b.size = s.size AND b.side = 1
LEFT JOIN filled l ON l.snapshot_id = o.snapshot_id AND l.size = s.size AND l.side = -1
