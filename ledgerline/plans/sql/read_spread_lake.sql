WITH l AS (
  SELECT file_path, line_no, regexp_replace(line, '\r$', '') AS t FROM lake_lines
), d AS (
  SELECT *, regexp_extract(t, '^"([^"]*)","([^"]*)",([^,]*),([^,]*),([^,]*)$', ['ts', 'bk', 'bid', 'ask', 'spread']) AS f
  FROM l WHERE split_part(t, ',', 1) NOT IN ('timestamp', 'orderbook_timestamp')
    AND regexp_full_match(t, '"([^"]*)","([^"]*)",([^,]*),([^,]*),([^,]*)')
), p AS (
  SELECT file_path, line_no,
    CASE WHEN regexp_full_match(f.ts, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?([+-][0-9]{2}:?[0-9]{2}|Z)') THEN TRY_CAST(f.ts AS TIMESTAMPTZ) END AS orderbook_timestamp,
    regexp_extract(file_path, '^markets/([^/]+)/', 1) AS book,
    CASE WHEN regexp_full_match(f.bid, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(f.bid AS DOUBLE) END AS bid,
    CASE WHEN regexp_full_match(f.ask, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(f.ask AS DOUBLE) END AS ask,
    CASE WHEN regexp_full_match(f.spread, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(f.spread AS DOUBLE) END AS spread,
    regexp_extract(file_path, '/bid_ask_spread/([0-9]{8})/', 1) AS date,
    regexp_extract(file_path, '/bid_ask_spread/[0-9]{8}/([0-9]{2})/', 1) AS hour
  FROM d
)
SELECT * FROM p WHERE orderbook_timestamp IS NOT NULL AND bid IS NOT NULL AND ask IS NOT NULL AND spread IS NOT NULL
