WITH members AS (
  SELECT field, nullif({{member_type}}, 'null') AS kind,
         TRY_CAST(obj ->> ('/' || replace(replace(field, '~', '~0'), '/', '~1')) AS BIGINT) AS whole
  FROM (SELECT obj, unnest(list_distinct(json_keys(obj))) AS field FROM {{record_objects}})
)
SELECT field,
       (row_number() OVER (ORDER BY field))::INT AS position,
       CASE WHEN bool_and(kind = 'integer') AND count(whole) = count(kind) THEN 'bigint'
            WHEN bool_and(kind IN ('integer', 'float')) THEN 'double'
            WHEN bool_and(kind = 'boolean') THEN 'boolean'
            WHEN bool_and(kind = 'array') THEN 'array'
            WHEN bool_and(kind = 'object') THEN 'struct'
            ELSE 'string' END AS inferred_type,
       count(*) AS present,
       count(kind) AS non_null
FROM members
GROUP BY field
