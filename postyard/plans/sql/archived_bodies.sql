SELECT object_key, log_offset, payload AS body FROM {{last_messages}}
