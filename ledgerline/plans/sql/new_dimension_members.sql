WITH vals AS (
  SELECT 'statuses' AS dimension, tx_status AS value, extract_date, 16 AS max_len FROM deposits
  UNION ALL SELECT 'statuses', tx_status, extract_date, 16 FROM withdrawals
  UNION ALL SELECT 'currencies', currency, extract_date, 16 FROM deposits
  UNION ALL SELECT 'currencies', currency, extract_date, 16 FROM withdrawals
  UNION ALL SELECT 'interfaces', interface, extract_date, 16 FROM withdrawals
  UNION ALL SELECT 'events', event_name, extract_date, 50 FROM account_events
  UNION ALL SELECT 'users', user_id, extract_date, 50 FROM accounts
), ok AS (
  SELECT * FROM vals WHERE value IS NOT NULL AND length(value) <= max_len
)
SELECT DISTINCT dimension, value FROM ok
WHERE extract_date = DATE '2024-05-15'
  AND (dimension, value) NOT IN (
    SELECT (dimension, value) FROM ok WHERE extract_date < DATE '2024-05-15')
