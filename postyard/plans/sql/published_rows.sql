SELECT unique_id AS msg_key, {{post_fields}}
FROM (SELECT * REPLACE (TRY_CAST(index AS INT) AS index) FROM source_posts)
