WITH current_dim AS (
  SELECT row_number() OVER (ORDER BY v) AS currency_sk, v AS currency_name
  FROM (SELECT currency AS v FROM deposits WHERE extract_date < DATE '2024-05-15'
        UNION SELECT currency FROM withdrawals WHERE extract_date < DATE '2024-05-15')
  WHERE v IS NOT NULL AND length(v) <= 16
), staged AS (
  SELECT 'deposits' AS fact, id, currency FROM deposits WHERE extract_date = DATE '2024-05-15'
  UNION ALL
  SELECT 'withdrawals', id, currency FROM withdrawals WHERE extract_date = DATE '2024-05-15'
)
SELECT s.fact, s.id, s.currency, c.currency_sk,
  (s.currency IS NOT NULL AND length(s.currency) <= 16 AND c.currency_sk IS NULL) AS is_new
FROM staged s LEFT JOIN current_dim c ON c.currency_name = s.currency
