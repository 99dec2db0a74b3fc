SELECT DISTINCT * FROM (
  SELECT 'statuses' AS dimension, tx_status AS value FROM deposits
  UNION ALL SELECT 'statuses', tx_status FROM withdrawals
  UNION ALL SELECT 'currencies', currency FROM deposits
  UNION ALL SELECT 'currencies', currency FROM withdrawals
) WHERE value IS NOT NULL
