obj ->> 'category' AS category,
CASE WHEN json_type(obj, 'index') LIKE '%BIGINT' THEN TRY_CAST(obj ->> 'index' AS INT) END AS index,
obj ->> 'unique_id' AS unique_id,
obj ->> 'title' AS title,
obj ->> 'description' AS description,
obj ->> 'follower_count' AS follower_count,
obj ->> 'tag_list' AS tag_list,
obj ->> 'is_image_or_video' AS is_image_or_video,
obj ->> 'image_src' AS image_src,
CASE WHEN json_type(obj, 'downloaded') LIKE '%BIGINT'
     THEN TRY_CAST(obj ->> 'downloaded' AS INT) END AS downloaded,
obj ->> 'save_location' AS save_location
