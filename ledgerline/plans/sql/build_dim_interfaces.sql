-- over star
SELECT interface_sk, interface_name FROM interface_dim
