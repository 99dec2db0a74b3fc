-- over star
SELECT 'deposits' AS fact, id, extract_date, event_timestamp, user_id, amount, NULL::VARCHAR AS interface, currency, tx_status, NULL::VARCHAR AS event_name FROM dep_first UNION ALL SELECT 'withdrawals', id, extract_date, event_timestamp, user_id, amount, interface, currency, tx_status, NULL FROM wd_first UNION ALL SELECT 'events', id, extract_date, event_timestamp, user_id, NULL, NULL, NULL, NULL, event_name FROM ev_first
