-- over star
SELECT event_date, interface, currency, count(*) AS withdrawals, count(*) FILTER (WHERE tx_status = 'complete') AS completed, CAST(COALESCE(sum(amount) FILTER (WHERE tx_status = 'complete'), 0) AS DECIMAL(38,18)) AS completed_amount FROM fact_withdrawals GROUP BY event_date, interface, currency
