SELECT request_id, {{post_fields}} FROM {{valid_requests}}
