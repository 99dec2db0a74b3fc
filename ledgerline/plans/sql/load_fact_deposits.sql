-- over star
SELECT * FROM fact_deposits
