(SELECT unique_id, category, unnest({{tags}}) AS tag FROM batch_posts)
