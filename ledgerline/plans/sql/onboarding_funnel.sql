-- over star
, listed AS (
  SELECT user_sk, date_trunc('week', min(extract_date))::DATE AS new_week
  FROM user_dim JOIN accounts USING (user_id) GROUP BY ALL
),
login AS (SELECT user_sk, min(event_timestamp) AS login FROM login_events GROUP BY ALL),
deposit AS (
  SELECT d.user_sk, min(d.event_timestamp) AS deposit FROM fact_deposits d JOIN login l USING (user_sk)
  WHERE d.event_timestamp >= l.login AND tx_status = 'complete' AND amount > 0 GROUP BY ALL
),
withdrawal AS (
  SELECT DISTINCT w.user_sk, true AS withdrew FROM fact_withdrawals w JOIN deposit d USING (user_sk)
  WHERE w.event_timestamp >= d.deposit AND tx_status = 'complete' AND amount > 0
)
SELECT new_week, count(*) AS users, count(login) AS logged_in, count(deposit) AS deposited, count(withdrew) AS withdrew
FROM listed LEFT JOIN login USING (user_sk) LEFT JOIN deposit USING (user_sk) LEFT JOIN withdrawal USING (user_sk)
GROUP BY new_week
