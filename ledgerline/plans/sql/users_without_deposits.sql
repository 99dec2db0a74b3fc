-- over star
SELECT user_sk, user_id FROM user_dim WHERE user_sk NOT IN (SELECT user_sk FROM fact_deposits)
