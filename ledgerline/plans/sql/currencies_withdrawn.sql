-- over star
SELECT count(DISTINCT currency_sk) AS total_unique_currencies_withdrew FROM fact_withdrawals WHERE tx_status = 'complete' AND event_date = DATE '2024-05-15'
