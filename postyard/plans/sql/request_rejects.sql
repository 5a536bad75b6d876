SELECT request_id, field, reason FROM {{request_fields}} WHERE reason IS NOT NULL
UNION ALL
SELECT request_id, 'body', 'not_object' FROM {{request_objects}} WHERE obj IS NULL
