-- over daily loads
SELECT fact, id, min(extract_date) AS extract_date, arg_min(user_id, extract_date) AS user_id,
  CAST(arg_min(event_timestamp, extract_date) AT TIME ZONE 'UTC' AS DATE) AS event_date
FROM versions ANTI JOIN loaded USING (fact, id)
WHERE valid AND day IS NOT NULL
GROUP BY fact, id
