SELECT unique_id, coalesce(len(string_split(tag_list, ',')), -1)::INT AS number_of_tags
FROM source_posts
