(SELECT unique_id, unnest({{tags}}) AS tag FROM stream_posts)
