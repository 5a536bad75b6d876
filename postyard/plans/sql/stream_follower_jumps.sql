SELECT *, if(followers > previous_followers, 'up', 'down') AS direction
FROM (SELECT log_offset, unique_id, lag(log_offset) OVER post AS previous_offset,
             lag(follower_count) OVER post AS previous_followers, follower_count AS followers
      FROM {{cleaned_posts}}
      WHERE follower_count IS NOT NULL
      WINDOW post AS (PARTITION BY unique_id ORDER BY log_offset))
WHERE previous_followers > 0
  AND (followers >= 2 * previous_followers::BIGINT OR followers <= previous_followers / 2)
