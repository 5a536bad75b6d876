SELECT *, (epoch_us(high_time) - epoch_us(msg_time)) // 1000 AS late_ms
FROM (SELECT log_offset, msg_time, max(msg_time) OVER (ORDER BY log_offset) AS high_time
      FROM post_messages)
WHERE epoch_us(high_time) - epoch_us(msg_time) > 600000000
