SELECT 'posts/' || unique_id || '.json' AS object_key, request_id, {{post_fields}}
FROM {{valid_requests}}
QUALIFY request_id = max(request_id) OVER (PARTITION BY unique_id)
