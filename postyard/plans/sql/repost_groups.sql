WITH RECURSIVE uses AS (
  SELECT unique_id, image_src FROM {{cleaned_posts}}
  UNION SELECT unique_id, image_src FROM batch_posts
),
stars AS (
  SELECT unique_id, min(unique_id) OVER (PARTITION BY image_src) AS centre
  FROM uses WHERE starts_with(image_src, 'https://')
),
links (source, target) AS (FROM stars UNION SELECT centre, unique_id FROM stars),
reached (unique_id, origin) AS (
  SELECT unique_id, unique_id FROM uses
  UNION SELECT target, origin FROM reached JOIN links ON source = unique_id WHERE origin < target
)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size
FROM (SELECT unique_id, min(origin) AS group_id FROM reached GROUP BY unique_id)
