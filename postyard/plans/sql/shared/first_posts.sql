(SELECT * FROM {{cleaned_posts}} QUALIFY log_offset = min(log_offset) OVER (PARTITION BY unique_id))
