SELECT log_offset, msg_time,
       CASE WHEN msg_value IS NULL THEN 'no_value'
            WHEN payload IS NULL THEN 'not_utf8'
            WHEN NOT json_valid(payload) THEN 'not_json'
            WHEN obj IS NULL THEN 'not_object'
            ELSE 'no_id' END AS reason,
       octet_length(msg_value) AS size_bytes
FROM {{parsed_messages}}
WHERE unique_id IS NULL
