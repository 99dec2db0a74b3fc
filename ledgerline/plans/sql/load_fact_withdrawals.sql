-- over star
SELECT * FROM fact_withdrawals
