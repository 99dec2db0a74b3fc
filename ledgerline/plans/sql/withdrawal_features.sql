-- over star
, money AS (
  SELECT user_sk, event_timestamp AS at, currency, amount, true AS deposited FROM fact_deposits
  WHERE tx_status = 'complete' AND amount > 0
  UNION ALL
  SELECT user_sk, event_timestamp, currency, -amount, false FROM fact_withdrawals
  WHERE tx_status = 'complete' AND amount > 0
),
moved AS (
  SELECT w.id, count(*) FILTER (deposited) AS deposits, count(*) FILTER (NOT deposited) AS withdrawals,
    sum(m.amount) FILTER (m.currency = w.currency) AS balance, max(m.at) FILTER (deposited) AS last_deposit
  FROM fact_withdrawals w JOIN money m ON m.user_sk = w.user_sk AND m.at < w.event_timestamp GROUP BY ALL
),
recent AS (
  SELECT w.id, count(*) AS logins FROM fact_withdrawals w JOIN login_events e ON e.user_sk = w.user_sk
    AND e.event_timestamp < w.event_timestamp AND e.event_timestamp >= w.event_timestamp - INTERVAL 7 DAYS
  GROUP BY ALL
)
SELECT id, user_sk, event_timestamp, amount, currency, tx_status,
  coalesce(deposits, 0) AS deposits_before, coalesce(withdrawals, 0) AS withdrawals_before,
  coalesce(balance, 0)::DECIMAL(38,18) AS balance_before,
  (epoch_us(event_timestamp) - epoch_us(last_deposit)) / 1e6 AS seconds_since_deposit,
  coalesce(logins, 0) AS logins_7d
FROM fact_withdrawals LEFT JOIN moved USING (id) LEFT JOIN recent USING (id)
