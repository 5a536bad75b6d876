WITH written AS {{last_messages}}
SELECT object_key,
       if(object_key IN (SELECT object_key FROM archive_objects), 'replaced', 'added') AS action,
       log_offset, {{post_fields}}
FROM written
UNION ALL
SELECT object_key, 'kept', NULL, {{post_fields}}
FROM {{parsed_objects}} ANTI JOIN written USING (object_key)
