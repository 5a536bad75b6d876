SELECT {{post_fields}}, tags AS tag_list_clean, size AS number_of_tags,
       s.tag_list_clean IS DISTINCT FROM tags OR s.number_of_tags IS DISTINCT FROM size AS repaired
FROM (SELECT *, string_split(tag_list, ',') AS tags, coalesce(len(tags), -1)::INT AS size
      FROM stream_posts) s
