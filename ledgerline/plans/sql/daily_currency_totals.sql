-- over star
SELECT event_date, currency, count(*) FILTER (WHERE fact = 'deposits') AS deposits, count(*) FILTER (WHERE fact = 'withdrawals') AS withdrawals, CAST(COALESCE(sum(amount) FILTER (WHERE fact = 'deposits'), 0) AS DECIMAL(38,18)) AS deposited, CAST(COALESCE(sum(amount) FILTER (WHERE fact = 'withdrawals'), 0) AS DECIMAL(38,18)) AS withdrawn, CAST(COALESCE(sum(amount) FILTER (WHERE fact = 'deposits'), 0) - COALESCE(sum(amount) FILTER (WHERE fact = 'withdrawals'), 0) AS DECIMAL(38,18)) AS net FROM completed_money WHERE tx_status = 'complete' GROUP BY event_date, currency
