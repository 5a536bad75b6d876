(SELECT * FROM {{cleaned_posts}} QUALIFY log_offset = max(log_offset) OVER (PARTITION BY unique_id))
