SELECT unique_id, 'posts/' || unique_id || '.json' AS object_key FROM source_posts
