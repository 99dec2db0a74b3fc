-- over star
SELECT event_date, count(DISTINCT currency_sk) FILTER (WHERE fact = 'deposits') AS currencies_deposited, count(DISTINCT currency_sk) FILTER (WHERE fact = 'withdrawals') AS currencies_withdrawn FROM completed_money WHERE tx_status = 'complete' GROUP BY event_date
