(SELECT * FROM {{cleaned_messages}} WHERE unique_id IS NOT NULL)
