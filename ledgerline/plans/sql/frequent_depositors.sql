-- over star
SELECT user_sk, count(*) AS historical_deposits FROM fact_deposits WHERE tx_status = 'complete' AND amount > 0 AND event_date <= DATE '2024-05-15' GROUP BY user_sk HAVING count(*) >= 5
