-- over star
SELECT count(DISTINCT user_sk) AS active_users FROM completed_money WHERE tx_status = 'complete' AND amount > 0 AND event_date = DATE '2024-05-15'
