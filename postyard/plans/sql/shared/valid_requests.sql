(SELECT request_id, received_at,
        v['category'] AS category, v['index']::INT AS index, v['unique_id'] AS unique_id,
        v['title'] AS title, v['description'] AS description, v['follower_count'] AS follower_count,
        v['tag_list'] AS tag_list, v['is_image_or_video'] AS is_image_or_video,
        v['image_src'] AS image_src, v['downloaded']::INT AS downloaded,
        v['save_location'] AS save_location
 FROM (SELECT request_id, received_at, map_from_entries(list((field, coerced))) AS v
       FROM {{request_fields}}
       GROUP BY request_id, received_at
       HAVING count(reason) = 0))
