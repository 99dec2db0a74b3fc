-- over star
SELECT user_sk, user_id, min(event_date) AS first_login, max(event_date) AS last_login, count(*) AS logins, count(*) FILTER (WHERE event_name = 'login_api') AS api_logins FROM login_events GROUP BY user_sk, user_id
