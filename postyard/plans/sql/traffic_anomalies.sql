WITH counts AS (SELECT {{msg_hour}} AS hour_start, count(*) AS messages FROM post_messages GROUP BY ALL),
grid AS (
  SELECT hour_of_day, timezone('UTC', day + to_hours(hour_of_day)) AS hour_start
  FROM (SELECT day, unnest(range(24)) AS hour_of_day
        FROM (SELECT DISTINCT timezone('UTC', msg_time)::DATE AS day FROM post_messages))
),
centred AS (
  SELECT *, median(messages) OVER (PARTITION BY hour_of_day) AS usual
  FROM (SELECT hour_of_day, hour_start, coalesce(messages, 0) AS messages
        FROM grid LEFT JOIN counts USING (hour_start))
)
SELECT hour_start, messages, usual,
       median(abs(messages - usual)) OVER (PARTITION BY hour_of_day) AS spread,
       CASE WHEN messages > usual + 4 * greatest(spread, 1) THEN 'surge'
            WHEN messages < usual - 4 * greatest(spread, 1) THEN 'drop'
            ELSE 'normal' END AS verdict
FROM centred
