-- over star
SELECT currency_sk, currency_name FROM currency_dim
