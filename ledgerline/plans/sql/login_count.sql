-- over star
SELECT user_sk, count(*) AS login_count FROM login_events WHERE user_id = 'c43fe18b48c8e29647032711251cb016' AND event_date BETWEEN DATE '2024-04-15' AND DATE '2024-05-15' GROUP BY user_sk
