-- over star
SELECT d.id, d.deposit_sk, u.user_id, c.currency_name, s.status_name, d.amount, d.event_date FROM fact_deposits d JOIN user_dim u ON u.user_sk = d.user_sk JOIN currency_dim c ON c.currency_sk = d.currency_sk JOIN status_dim s ON s.status_sk = d.status_sk
