-- over star
SELECT event_date, count(DISTINCT user_sk) AS active_users FROM completed_money WHERE tx_status = 'complete' AND amount > 0 GROUP BY event_date
