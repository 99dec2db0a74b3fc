-- over star
SELECT user_sk, user_id FROM user_dim
