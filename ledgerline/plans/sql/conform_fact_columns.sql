SELECT 'deposits' AS fact, id, extract_date, event_timestamp,
  CAST(event_timestamp AT TIME ZONE 'UTC' AS DATE) AS event_date,
  COALESCE(amount, 0)::DECIMAL(36,18) AS amount
FROM deposits
UNION ALL
SELECT 'withdrawals', id, extract_date, event_timestamp,
  CAST(event_timestamp AT TIME ZONE 'UTC' AS DATE), amount
FROM withdrawals
