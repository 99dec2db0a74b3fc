-- over daily loads
, everything AS (
  SELECT table_name, row_number() OVER (PARTITION BY table_name ORDER BY day, v) AS row_sk, v AS source_value, day FROM member_values
  UNION ALL SELECT 'fact_' || fact, row_sk, id::VARCHAR, extract_date FROM loaded
)
SELECT table_name, row_sk, source_value, timezone('UTC', day::TIMESTAMP) AS create_at FROM everything WHERE day > DATE '2024-05-15'
