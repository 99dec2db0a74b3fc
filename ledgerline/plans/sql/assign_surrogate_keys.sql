WITH listed AS (
  SELECT user_id, min(CASE WHEN extract_date < DATE '2024-04-15' THEN 0 ELSE 1 END) AS load_no
  FROM accounts WHERE user_id IS NOT NULL AND length(user_id) <= 50
  GROUP BY user_id
)
SELECT user_id, row_number() OVER (ORDER BY load_no, user_id) AS user_sk, load_no = 1 AS is_new
FROM listed
