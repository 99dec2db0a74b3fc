-- over star
, latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY fact, id ORDER BY extract_date DESC,
      event_timestamp DESC NULLS LAST, amount DESC NULLS LAST, tx_status DESC NULLS LAST,
      currency DESC NULLS LAST, user_id DESC NULLS LAST, interface DESC NULLS LAST) AS rn
    FROM (
      SELECT 'deposits' AS fact, id, event_timestamp, user_id, amount, NULL AS interface, currency, tx_status, extract_date FROM deposits
      UNION ALL
      SELECT 'withdrawals', id, event_timestamp, user_id, amount, interface, currency, tx_status, extract_date FROM withdrawals
    )) WHERE rn = 1
),
loaded AS (
  SELECT 'deposits' AS fact, id, deposit_sk AS fact_sk, event_timestamp, user_id, amount, NULL AS interface, currency, tx_status FROM fact_deposits
  UNION ALL
  SELECT 'withdrawals', id, withdrawal_sk, event_timestamp, user_id, amount, interface, currency, tx_status FROM fact_withdrawals
),
pairs AS (
  SELECT l.fact, l.id, l.fact_sk, l.amount AS old_amount,
    CASE WHEN l.fact = 'deposits' THEN coalesce(n.amount, 0) ELSE n.amount END::DECIMAL(36,18) AS new_amount,
    l.currency AS old_currency, n.currency AS new_currency, l.tx_status AS old_tx_status, n.tx_status AS new_tx_status,
    (l.event_timestamp, l.user_id, l.interface) IS DISTINCT FROM (n.event_timestamp, n.user_id, n.interface) AS moved,
    n.event_timestamp IS NOT NULL AND n.user_id IN (SELECT user_id FROM user_dim)
      AND (l.fact = 'deposits' OR (n.interface IS NOT NULL AND length(n.interface) <= 16)) AS passes,
    CASE WHEN l.fact = 'deposits' THEN 5 ELSE 8 END AS longest
  FROM loaded l JOIN latest n USING (fact, id)
)
SELECT fact, id, fact_sk, old_amount, new_amount, old_currency, new_currency, old_tx_status, new_tx_status
FROM pairs
WHERE (moved OR old_amount IS DISTINCT FROM new_amount OR old_currency IS DISTINCT FROM new_currency
    OR old_tx_status IS DISTINCT FROM new_tx_status)
  AND passes AND new_amount IS NOT NULL AND length(new_currency) <= longest AND length(new_tx_status) <= 16
