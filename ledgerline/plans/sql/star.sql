-- The full star load restated as common table expressions over the extracts.
WITH
user_dim AS (
  SELECT row_number() OVER (ORDER BY user_id) AS user_sk, user_id
  FROM (SELECT DISTINCT user_id FROM accounts WHERE user_id IS NOT NULL AND length(user_id) <= 50)
),
currency_dim AS (
  SELECT row_number() OVER (ORDER BY v) AS currency_sk, v AS currency_name
  FROM (SELECT currency AS v FROM deposits UNION SELECT currency FROM withdrawals)
  WHERE v IS NOT NULL AND length(v) <= 16
),
status_dim AS (
  SELECT row_number() OVER (ORDER BY v) AS status_sk, v AS status_name
  FROM (SELECT tx_status AS v FROM deposits UNION SELECT tx_status FROM withdrawals)
  WHERE v IS NOT NULL AND length(v) <= 16
),
interface_dim AS (
  SELECT row_number() OVER (ORDER BY v) AS interface_sk, v AS interface_name
  FROM (SELECT DISTINCT interface AS v FROM withdrawals)
  WHERE v IS NOT NULL AND length(v) <= 16
),
event_dim AS (
  SELECT row_number() OVER (ORDER BY v) AS event_sk, v AS event_name
  FROM (SELECT DISTINCT event_name AS v FROM account_events)
  WHERE v IS NOT NULL AND length(v) <= 50
),
dep_first AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY extract_date,
      event_timestamp DESC NULLS LAST, amount DESC NULLS LAST, tx_status DESC NULLS LAST,
      currency DESC NULLS LAST, user_id DESC NULLS LAST) AS rn
    FROM deposits) WHERE rn = 1
),
wd_first AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY extract_date,
      event_timestamp DESC NULLS LAST, amount DESC NULLS LAST, tx_status DESC NULLS LAST,
      currency DESC NULLS LAST, user_id DESC NULLS LAST, interface DESC NULLS LAST) AS rn
    FROM withdrawals) WHERE rn = 1
),
ev_first AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY extract_date,
      event_timestamp DESC NULLS LAST, user_id DESC NULLS LAST, event_name DESC NULLS LAST) AS rn
    FROM account_events) WHERE rn = 1
),
dep_checked AS (
  SELECT d.*, u.user_sk, list_filter([
      CASE WHEN d.event_timestamp IS NULL THEN 'time_null' END,
      CASE WHEN u.user_sk IS NULL THEN 'user_unknown' END,
      CASE WHEN d.currency IS NULL OR length(d.currency) > 5 THEN 'currency_invalid' END,
      CASE WHEN d.tx_status IS NULL OR length(d.tx_status) > 16 THEN 'status_invalid' END
    ], lambda x: x IS NOT NULL) AS failed
  FROM dep_first d LEFT JOIN user_dim u ON u.user_id = d.user_id
),
wd_checked AS (
  SELECT w.*, u.user_sk, list_filter([
      CASE WHEN w.event_timestamp IS NULL THEN 'time_null' END,
      CASE WHEN u.user_sk IS NULL THEN 'user_unknown' END,
      CASE WHEN w.amount IS NULL THEN 'amount_null' END,
      CASE WHEN w.currency IS NULL OR length(w.currency) > 8 THEN 'currency_invalid' END,
      CASE WHEN w.tx_status IS NULL OR length(w.tx_status) > 16 THEN 'status_invalid' END,
      CASE WHEN w.interface IS NULL OR length(w.interface) > 16 THEN 'interface_invalid' END
    ], lambda x: x IS NOT NULL) AS failed
  FROM wd_first w LEFT JOIN user_dim u ON u.user_id = w.user_id
),
ev_checked AS (
  SELECT e.*, u.user_sk, list_filter([
      CASE WHEN e.event_timestamp IS NULL THEN 'time_null' END,
      CASE WHEN u.user_sk IS NULL OR length(e.user_id) > 40 THEN 'user_unknown' END,
      CASE WHEN e.event_name IS NULL OR length(e.event_name) > 50 THEN 'event_name_invalid' END
    ], lambda x: x IS NOT NULL) AS failed
  FROM ev_first e LEFT JOIN user_dim u ON u.user_id = e.user_id
),
fact_deposits AS (
  SELECT row_number() OVER (ORDER BY d.event_timestamp, d.id) AS deposit_sk, d.id,
    d.event_timestamp, d.user_id, d.user_sk, COALESCE(d.amount, 0)::DECIMAL(36,18) AS amount,
    d.currency, c.currency_sk, d.tx_status, s.status_sk,
    CAST(d.event_timestamp AT TIME ZONE 'UTC' AS DATE) AS event_date
  FROM dep_checked d JOIN currency_dim c ON c.currency_name = d.currency
    JOIN status_dim s ON s.status_name = d.tx_status
  WHERE len(d.failed) = 0
),
fact_withdrawals AS (
  SELECT row_number() OVER (ORDER BY w.event_timestamp, w.id) AS withdrawal_sk, w.id,
    w.event_timestamp, w.user_id, w.user_sk, w.amount, w.interface, i.interface_sk,
    w.currency, c.currency_sk, w.tx_status, s.status_sk,
    CAST(w.event_timestamp AT TIME ZONE 'UTC' AS DATE) AS event_date
  FROM wd_checked w JOIN currency_dim c ON c.currency_name = w.currency
    JOIN status_dim s ON s.status_name = w.tx_status
    JOIN interface_dim i ON i.interface_name = w.interface
  WHERE len(w.failed) = 0
),
fact_events AS (
  SELECT row_number() OVER (ORDER BY e.event_timestamp, e.id) AS event_sk, e.id,
    e.event_timestamp, e.user_id, e.user_sk, e.event_name, d.event_sk AS event_dim_sk,
    CAST(e.event_timestamp AT TIME ZONE 'UTC' AS DATE) AS event_date
  FROM ev_checked e JOIN event_dim d ON d.event_name = e.event_name
  WHERE len(e.failed) = 0
),
rejects AS (
  SELECT 'deposits' AS fact, id, failed FROM dep_checked WHERE len(failed) > 0
  UNION ALL SELECT 'withdrawals', id, failed FROM wd_checked WHERE len(failed) > 0
  UNION ALL SELECT 'events', id, failed FROM ev_checked WHERE len(failed) > 0
),
completed_money AS (
  SELECT 'deposits' AS fact, id, user_sk, amount, currency, currency_sk, tx_status, event_date FROM fact_deposits
  UNION ALL
  SELECT 'withdrawals', id, user_sk, amount, currency, currency_sk, tx_status, event_date FROM fact_withdrawals
),
login_events AS (
  SELECT * FROM fact_events WHERE event_name IN ('login', 'login_api')
)
