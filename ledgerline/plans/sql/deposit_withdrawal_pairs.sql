-- over star
SELECT count(*) AS pairs FROM fact_deposits d JOIN fact_withdrawals w ON d.user_sk = w.user_sk WHERE d.tx_status = 'complete' AND d.amount > 0 AND w.tx_status = 'complete' AND w.amount > 0 AND (d.event_date = DATE '2024-05-15' OR w.event_date = DATE '2024-05-15')
