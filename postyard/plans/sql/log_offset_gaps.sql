SELECT lag(log_offset) OVER log + 1 AS first_missing, log_offset - 1 AS last_missing,
       log_offset - lag(log_offset) OVER log - 1 AS missing,
       lag(msg_time) OVER log AS time_before, msg_time AS time_after
FROM post_messages
WINDOW log AS (ORDER BY log_offset)
QUALIFY missing > 0
