(SELECT *,
        CASE WHEN unique_id IS NULL THEN 'null_key'
             WHEN unique_id IN (SELECT unique_id FROM stream_posts) THEN 'already_stored'
             WHEN log_offset > first_offset THEN 'repeat' END AS reason
 FROM (SELECT log_offset, unique_id, min(log_offset) OVER (PARTITION BY unique_id) AS first_offset
       FROM {{parsed_messages}})
 WHERE reason IS NOT NULL)
