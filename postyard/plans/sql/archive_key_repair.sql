SELECT object_key, unique_id, {{safe_key}} AS safe_key,
       CASE WHEN unique_id IS NULL THEN 'unreadable'
            WHEN NOT {{is_newest_object}} THEN 'superseded'
            WHEN object_key = safe_key THEN 'keep'
            ELSE 'move' END AS action
FROM {{parsed_objects}}
WHERE object_key != 'posts/'
