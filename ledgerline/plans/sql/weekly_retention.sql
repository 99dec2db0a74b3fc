-- over star
, days AS (
  SELECT DISTINCT user_sk, date_trunc('week', event_date)::DATE AS week
  FROM completed_money WHERE tx_status = 'complete' AND amount > 0
),
started AS (SELECT user_sk, min(week) AS cohort_week FROM days GROUP BY ALL),
sizes AS (SELECT cohort_week, count(*) AS cohort_users FROM started GROUP BY ALL)
SELECT cohort_week, ((week - cohort_week) // 7)::INT AS weeks_since, count(*) AS active_users, any_value(cohort_users) AS cohort_users
FROM days JOIN started USING (user_sk) JOIN sizes USING (cohort_week)
GROUP BY ALL
