SELECT unique_id, string_split(tag_list, ',') AS tags FROM source_posts
