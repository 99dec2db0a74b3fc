-- Deliveries loaded day by day, restated as common table expressions over the extracts.
WITH
user_values AS (SELECT user_id AS v, min(extract_date) AS day FROM accounts WHERE length(user_id) <= 50 GROUP BY ALL),
member_values AS (
  SELECT 'dim_users' AS table_name, v, day FROM user_values
  UNION ALL
  SELECT table_name, v, min(extract_date) FROM (
    SELECT 'dim_currencies' AS table_name, currency AS v, extract_date, 16 AS longest FROM deposits
    UNION ALL SELECT 'dim_currencies', currency, extract_date, 16 FROM withdrawals
    UNION ALL SELECT 'dim_statuses', tx_status, extract_date, 16 FROM deposits
    UNION ALL SELECT 'dim_statuses', tx_status, extract_date, 16 FROM withdrawals
    UNION ALL SELECT 'dim_interfaces', interface, extract_date, 16 FROM withdrawals
    UNION ALL SELECT 'dim_events', event_name, extract_date, 50 FROM account_events
  ) WHERE length(v) <= longest GROUP BY ALL
),
delivered AS (
  SELECT 'deposits' AS fact, id, extract_date, event_timestamp, user_id, coalesce(amount, 0) AS amount, amount AS given,
    tx_status, currency, NULL AS interface, NULL AS event_name,
    length(currency) <= 5 AND length(tx_status) <= 16 AS fits FROM deposits
  UNION ALL
  SELECT 'withdrawals', id, extract_date, event_timestamp, user_id, amount, amount, tx_status, currency, interface, NULL,
    amount IS NOT NULL AND length(currency) <= 8 AND length(tx_status) <= 16 AND length(interface) <= 16 FROM withdrawals
  UNION ALL
  SELECT 'events', id, extract_date, event_timestamp, user_id, NULL, NULL, NULL, NULL, NULL, event_name,
    length(event_name) <= 50 AND length(user_id) <= 40 FROM account_events
),
versions AS (
  SELECT *, fits AND event_timestamp IS NOT NULL AS valid FROM (
    SELECT *, row_number() OVER (PARTITION BY fact, id, extract_date ORDER BY event_timestamp DESC NULLS LAST,
      given DESC NULLS LAST, tx_status DESC NULLS LAST, currency DESC NULLS LAST, user_id DESC NULLS LAST,
      interface DESC NULLS LAST, event_name DESC NULLS LAST) AS rn
    FROM delivered) LEFT JOIN user_values ON v = user_id
  WHERE rn = 1
),
loaded AS (
  SELECT *, row_number() OVER (PARTITION BY fact ORDER BY extract_date, event_timestamp, id) AS row_sk FROM (
    SELECT *, row_number() OVER (PARTITION BY fact, id ORDER BY extract_date) AS turn
    FROM versions WHERE valid AND day <= extract_date)
  WHERE turn = 1
)
