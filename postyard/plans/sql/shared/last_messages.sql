(SELECT *, 'posts/' || unique_id || '.json' AS object_key
 FROM {{parsed_messages}}
 WHERE unique_id IS NOT NULL
 QUALIFY log_offset = max(log_offset) OVER (PARTITION BY unique_id))
