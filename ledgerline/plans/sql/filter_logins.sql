-- over star
SELECT id, user_sk, user_id, event_name, event_date FROM login_events WHERE event_date BETWEEN DATE '2024-04-15' AND DATE '2024-05-15'
