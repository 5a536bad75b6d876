WITH from_log AS (SELECT {{batch_fields}} FROM {{last_posts}}),
surviving AS (
  SELECT * FROM {{record_objects}}
  WHERE unique_id IS NOT NULL
    AND object_key NOT IN (SELECT 'posts/' || unique_id || '.json' FROM from_log)
  QUALIFY {{is_newest_object}}
),
candidates AS (
  SELECT *, 'log' AS origin FROM from_log
  UNION ALL BY NAME
  SELECT {{batch_fields}}, 'archive' AS origin FROM (SELECT {{cleaned_columns}} FROM surviving)
  UNION ALL BY NAME
  SELECT *, 'table' AS origin FROM batch_posts
)
SELECT * FROM candidates
QUALIFY row_number() OVER (
  PARTITION BY unique_id ORDER BY list_position(['log', 'archive', 'table'], origin)) = 1
