-- over star
SELECT status_sk, status_name FROM status_dim
