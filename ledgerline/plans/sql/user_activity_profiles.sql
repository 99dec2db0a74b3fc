-- over star
, moved AS (SELECT * FROM completed_money WHERE tx_status = 'complete' AND amount > 0)
SELECT user_sk, user_id,
  (SELECT count(*) FROM moved m WHERE m.user_sk = u.user_sk AND fact = 'deposits') AS deposits,
  (SELECT count(*) FROM moved m WHERE m.user_sk = u.user_sk AND fact = 'withdrawals') AS withdrawals,
  (SELECT count(DISTINCT currency_sk) FROM moved m WHERE m.user_sk = u.user_sk) AS currencies,
  (SELECT min(event_date) FROM moved m WHERE m.user_sk = u.user_sk) AS first_active,
  (SELECT max(event_date) FROM moved m WHERE m.user_sk = u.user_sk) AS last_active,
  (SELECT count(DISTINCT event_date) FROM moved m WHERE m.user_sk = u.user_sk) AS active_days,
  (SELECT count(*) FROM login_events l WHERE l.user_sk = u.user_sk) AS logins,
  (SELECT max(event_date) FROM login_events l WHERE l.user_sk = u.user_sk) AS last_login
FROM user_dim u
