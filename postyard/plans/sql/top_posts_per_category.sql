SELECT category,
       (row_number() OVER (PARTITION BY category ORDER BY follower_count DESC, unique_id))::INT
         AS position,
       unique_id, title, follower_count
FROM {{last_posts}}
WHERE follower_count IS NOT NULL
QUALIFY position <= 10
