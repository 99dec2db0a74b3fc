-- over star
SELECT 'dim_interfaces' AS table_name, count(*) AS rows FROM interface_dim UNION ALL SELECT 'dim_statuses', count(*) FROM status_dim UNION ALL SELECT 'dim_events', count(*) FROM event_dim UNION ALL SELECT 'dim_currencies', count(*) FROM currency_dim UNION ALL SELECT 'dim_users', count(*) FROM user_dim UNION ALL SELECT 'fact_withdrawals', count(*) FROM fact_withdrawals UNION ALL SELECT 'fact_events', count(*) FROM fact_events UNION ALL SELECT 'fact_deposits', count(*) FROM fact_deposits
