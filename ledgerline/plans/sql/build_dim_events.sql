-- over star
SELECT event_sk, event_name FROM event_dim
