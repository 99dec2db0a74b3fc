SELECT DISTINCT * FROM (
  SELECT 'deposits' AS source, 'tx_status' AS column_name, tx_status AS value FROM deposits
  UNION ALL SELECT 'deposits', 'currency', currency FROM deposits
  UNION ALL SELECT 'withdrawals', 'tx_status', tx_status FROM withdrawals
  UNION ALL SELECT 'withdrawals', 'interface', interface FROM withdrawals
  UNION ALL SELECT 'withdrawals', 'currency', currency FROM withdrawals
  UNION ALL SELECT 'account_events', 'event_name', event_name FROM account_events
) WHERE value IS NOT NULL
