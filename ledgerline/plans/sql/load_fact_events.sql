-- over star
SELECT * FROM fact_events
