SELECT msg_day,
       CASE WHEN unique_id IS NULL THEN 'no_id'
            WHEN msg_key IS NULL THEN 'no_key'
            WHEN msg_key = encode(unique_id) THEN 'matches'
            ELSE 'differs' END AS verdict,
       count(*) AS messages, min(log_offset) AS first_offset
FROM {{parsed_messages}}
GROUP BY ALL
