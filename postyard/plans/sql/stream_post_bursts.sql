WITH steps AS (
  SELECT unique_id, msg_time, log_offset,
         coalesce(epoch_us(msg_time) - epoch_us(lag(msg_time) OVER post) > 1800000000, true) AS opens
  FROM {{cleaned_posts}}
  WINDOW post AS (PARTITION BY unique_id ORDER BY msg_time, log_offset)
)
SELECT unique_id, min(msg_time) AS burst_start, max(msg_time) AS burst_end, count(*) AS messages,
       max(log_offset) AS last_offset
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY unique_id ORDER BY msg_time) AS burst FROM steps)
GROUP BY unique_id, burst
HAVING count(*) >= 3
