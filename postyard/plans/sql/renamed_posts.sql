SELECT * RENAME (index AS index_var) FROM (SELECT {{post_fields}} FROM source_posts)
