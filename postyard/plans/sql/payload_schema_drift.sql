WITH members AS (
  SELECT msg_day, field, {{member_type}} AS json_type
  FROM (SELECT msg_day, obj, unnest(list_distinct(json_keys(obj))) AS field FROM {{parsed_messages}})
)
SELECT msg_day, field, json_type, count(*) AS messages,
       CASE WHEN field NOT IN {{field_names}} THEN 'unknown_field'
            WHEN json_type = if(field IN ('index', 'downloaded'), 'integer', 'string') THEN 'declared'
            ELSE 'wrong_type' END AS status,
       min(msg_day) OVER (PARTITION BY field, json_type) AS first_day
FROM members
GROUP BY msg_day, field, json_type
