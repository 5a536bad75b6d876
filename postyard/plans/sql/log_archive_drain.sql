SELECT object_key, log_offset, {{post_fields}} FROM {{last_messages}}
