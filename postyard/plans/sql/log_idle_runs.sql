WITH steps AS (
  SELECT log_offset, msg_time,
         epoch_us(msg_time) - epoch_us(lag(msg_time) OVER (ORDER BY msg_time)) AS pause
  FROM post_messages
)
SELECT min(msg_time) AS run_start, max(msg_time) AS run_end, count(*) AS messages,
       min(log_offset) AS min_offset, max(log_offset) AS max_offset,
       max(pause // 1000) FILTER (pause > 10000000) AS idle_before_ms
FROM (SELECT *, count(*) FILTER (pause > 10000000) OVER (ORDER BY msg_time) AS run FROM steps)
GROUP BY run
