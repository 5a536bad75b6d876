SELECT unique_id, save_location, substr(save_location, 16) AS path FROM source_posts
