(SELECT * FROM {{parsed_objects}} WHERE regexp_full_match(object_key, 'posts/[^/]*[.]json'))
