-- over star
SELECT CAST(sum(d.amount) AS DECIMAL(38,18)) AS total_amount_deposited FROM fact_deposits d JOIN currency_dim c ON c.currency_sk = d.currency_sk WHERE c.currency_name = 'mxn' AND d.tx_status = 'complete' AND d.event_date = DATE '2024-05-15'
