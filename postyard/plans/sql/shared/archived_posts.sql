(SELECT {{cleaned_columns}}
 FROM (SELECT * FROM {{record_objects}} WHERE unique_id IS NOT NULL QUALIFY {{is_newest_object}}))
