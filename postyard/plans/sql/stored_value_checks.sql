WITH posts AS (
  SELECT 'batch' AS target, *, tag_list_count AS tag_count FROM batch_posts
  UNION ALL BY NAME
  SELECT 'stream' AS target, *, number_of_tags AS tag_count FROM stream_posts
),
verdicts AS (
  SELECT target, unique_id,
         coalesce(trim(category, ' '), '') = '' AS no_category,
         follower_count IS NULL AS unknown_followers,
         follower_count < 0 AS negative_followers,
         tag_count IS DISTINCT FROM coalesce(len(string_split(tag_list, ',')), -1) AS wrong_tag_count,
         coalesce(is_image_or_video, '') NOT IN ('image', 'video', 'slides') AS unknown_media,
         coalesce(image_src, '') NOT LIKE 'https://%' AS no_image_address,
         coalesce(downloaded, -1) NOT IN (0, 1) AS unclear_download,
         coalesce(save_location, '') NOT LIKE '/%' AS no_storage_path
  FROM posts
)
SELECT target, fault, count(*) AS posts, min(unique_id) AS example_id
FROM (UNPIVOT verdicts ON COLUMNS(* EXCLUDE (target, unique_id)) INTO NAME fault VALUE applies)
WHERE applies
GROUP BY target, fault
