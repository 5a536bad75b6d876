WITH published AS (
  SELECT unique_id, msg_time, min(log_offset) AS first_offset FROM {{cleaned_posts}} GROUP BY ALL
)
SELECT request_id, r.unique_id,
       coalesce(msg_time <= received_at + INTERVAL 5 MINUTE, false) AS delivered,
       if(delivered, first_offset, NULL) AS log_offset,
       if(delivered, (epoch_us(msg_time) - epoch_us(received_at)) // 1000, NULL) AS delay_ms
FROM {{valid_requests}} r
ASOF LEFT JOIN published m ON r.unique_id = m.unique_id AND received_at <= msg_time
