SELECT log_offset, msg_time, unique_id
FROM {{parsed_messages}}
QUALIFY msg_value IS NULL OR log_offset = min(log_offset) OVER (
  PARTITION BY msg_value ORDER BY epoch_us(msg_time)
  RANGE BETWEEN 600000000 PRECEDING AND 600000000 FOLLOWING)
