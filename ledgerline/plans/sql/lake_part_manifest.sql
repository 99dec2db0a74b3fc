WITH f AS (
  SELECT file_path,
    count(*) FILTER (WHERE split_part(regexp_replace(line, '\r$', ''), ',', 1) NOT IN ('timestamp', 'orderbook_timestamp')) AS data_lines
  FROM lake_lines GROUP BY file_path
)
SELECT regexp_extract(file_path, '^markets/([^/]+)/', 1) AS book,
  regexp_extract(file_path, '/bid_ask_spread/([0-9]{8})/', 1) AS date,
  regexp_extract(file_path, '/bid_ask_spread/[0-9]{8}/([0-9]{2})/', 1) AS hour,
  max(CAST(regexp_extract(file_path, 'part-([0-9]+)\.csv$', 1) AS INTEGER)) AS max_part,
  count(*) AS files, CAST(sum(data_lines) AS BIGINT) AS data_lines
FROM f GROUP BY 1, 2, 3
