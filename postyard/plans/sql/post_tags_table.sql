SELECT unique_id, generate_subscripts(tags, 1)::INT AS position, unnest(tags) AS tag, category
FROM (SELECT *, coalesce(tag_list_clean, string_split(tag_list, ',')) AS tags FROM stream_posts)
