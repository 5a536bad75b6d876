SELECT request_id, unique_id AS msg_key, {{post_fields}} FROM {{valid_requests}}
