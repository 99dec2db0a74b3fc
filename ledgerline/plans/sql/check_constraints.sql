-- over star
SELECT fact, id, failed FROM rejects
