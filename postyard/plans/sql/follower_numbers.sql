SELECT unique_id, follower_count, {{follower_number}} AS followers FROM source_posts
