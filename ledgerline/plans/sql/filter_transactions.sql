-- over star
SELECT fact, id, user_sk, amount, currency, event_date FROM completed_money WHERE tx_status = 'complete' AND amount > 0 AND event_date = DATE '2024-05-15'
