SELECT m.unique_id, m.log_offset, m.msg_time, o.modified_at AS archived_at,
       CASE WHEN o.object_key IS NULL THEN 'missing'
            WHEN o.unique_id IS NULL THEN 'unreadable'
            ELSE 'stale' END AS status
FROM (SELECT *, struct_pack({{post_fields}}) AS record FROM {{last_messages}}) m
LEFT JOIN (SELECT *, struct_pack({{post_fields}}) AS record FROM {{parsed_objects}}) o
  ON m.object_key = o.object_key
WHERE m.record IS DISTINCT FROM o.record
