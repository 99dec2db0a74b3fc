-- over star
SELECT user_sk, user_id, max(event_date) AS last_login FROM login_events WHERE user_id = 'c43fe18b48c8e29647032711251cb016' GROUP BY user_sk, user_id
