-- Landed snapshots decoded and classified, restated over book_snapshots.
WITH
landed AS (
  SELECT DISTINCT ON (snapshot_id) snapshot_id, lower(trim(book)) AS book, received_at, body
  FROM book_snapshots
),
parsed AS (
  SELECT *, CASE WHEN json_valid(body) THEN json_transform(body,
    '{"success":"BOOLEAN","payload":{"updated_at":"VARCHAR","sequence":"VARCHAR","bids":[{"price":"VARCHAR","amount":"VARCHAR"}],"asks":[{"price":"VARCHAR","amount":"VARCHAR"}]}}')
    END AS j
  FROM landed
),
typed AS (
  SELECT snapshot_id, book, received_at,
    coalesce(j.success, false) AND j.payload IS NOT NULL
      AND j.payload.bids IS NOT NULL AND j.payload.asks IS NOT NULL AS shaped,
    CASE WHEN regexp_full_match(j.payload.updated_at,
      '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?([+-][0-9]{2}:[0-9]{2}|Z)')
      THEN TRY_CAST(j.payload.updated_at AS TIMESTAMPTZ) END AS ts,
    CASE WHEN regexp_full_match(j.payload.sequence, '[+-]?[0-9]+')
      THEN TRY_CAST(j.payload.sequence AS BIGINT) END AS seq,
    list_transform(j.payload.bids, lambda x: {'price': CASE WHEN regexp_full_match(x.price, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(x.price AS DOUBLE) END,
      'amount': CASE WHEN regexp_full_match(x.amount, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(x.amount AS DOUBLE) END}) AS b,
    list_transform(j.payload.asks, lambda x: {'price': CASE WHEN regexp_full_match(x.price, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(x.price AS DOUBLE) END,
      'amount': CASE WHEN regexp_full_match(x.amount, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(x.amount AS DOUBLE) END}) AS a
  FROM parsed
),
classified AS (
  SELECT *, CASE
      WHEN NOT shaped THEN 'malformed'
      WHEN ts IS NULL THEN 'bad_time'
      WHEN seq IS NULL THEN 'bad_sequence'
      WHEN len(list_filter(b, lambda x: x.price IS NULL OR x.amount IS NULL)) > 0
        OR len(list_filter(a, lambda x: x.price IS NULL OR x.amount IS NULL)) > 0 THEN 'bad_level'
    END AS reject_reason
  FROM typed
),
valid AS (
  SELECT snapshot_id, book, received_at, ts AS updated_at, seq AS sequence, b AS bids, a AS asks,
    list_max(list_transform(b, lambda x: x.price)) AS best_bid,
    list_min(list_transform(a, lambda x: x.price)) AS best_ask
  FROM classified WHERE reject_reason IS NULL
),
obs AS (
  SELECT snapshot_id, book, updated_at AS orderbook_timestamp, sequence, best_bid AS bid, best_ask AS ask,
    (best_ask - best_bid) * 100 / best_ask AS spread
  FROM valid WHERE best_bid IS NOT NULL AND best_ask IS NOT NULL AND best_ask <> 0
)
