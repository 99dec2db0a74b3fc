-- over star and snapshots
, money AS (
  SELECT 'deposits' AS fact, id, currency, amount, event_timestamp FROM fact_deposits
  UNION ALL SELECT 'withdrawals', id, currency, amount, event_timestamp FROM fact_withdrawals
),
rated AS (
  SELECT m.*, (SELECT {'bid': bid, 'at': orderbook_timestamp} FROM obs o
    WHERE o.book = lower(m.currency) || '_mxn' AND o.orderbook_timestamp <= m.event_timestamp
    ORDER BY orderbook_timestamp DESC, sequence DESC, snapshot_id DESC LIMIT 1) AS quote
  FROM money m
)
SELECT fact, id, currency, amount,
  CASE WHEN lower(currency) = 'mxn' THEN 1.0::DOUBLE ELSE quote.bid END AS rate,
  CASE WHEN lower(currency) <> 'mxn' THEN quote.at END AS rate_time,
  amount::DOUBLE * CASE WHEN lower(currency) = 'mxn' THEN 1.0::DOUBLE ELSE quote.bid END AS amount_mxn
FROM rated
