WITH members AS (
  SELECT request_id, field, {{member_type}} AS json_type
  FROM (SELECT *, unnest(list_distinct(json_keys(obj))) AS field
        FROM {{request_objects}} SEMI JOIN {{valid_requests}} USING (request_id))
)
SELECT field, json_type, if(field IN {{field_names}}, 'coerced', 'dropped') AS action,
       count(*) AS requests, min(request_id) AS first_request_id
FROM members
WHERE field NOT IN {{field_names}}
   OR json_type != if(field IN ('index', 'downloaded'), 'integer', 'string')
GROUP BY field, json_type
