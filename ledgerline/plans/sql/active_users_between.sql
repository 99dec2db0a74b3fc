-- over star
, moved AS (SELECT DISTINCT fact, user_sk, event_date FROM completed_money WHERE tx_status = 'complete' AND amount > 0),
spans AS (SELECT DISTINCT event_date - 29 AS first_day, event_date AS last_day FROM moved),
seen AS (
  SELECT first_day, last_day, user_sk, bool_or(fact = 'deposits') AS d, bool_or(fact = 'withdrawals') AS w
  FROM spans JOIN moved ON event_date BETWEEN first_day AND last_day GROUP BY ALL
)
SELECT first_day, last_day, count(*) AS active_users, count(*) FILTER (d) AS depositors, count(*) FILTER (d AND NOT w) AS only_deposited
FROM seen GROUP BY ALL
