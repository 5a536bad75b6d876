SELECT ['both', 'category', 'media', 'total'][grouping(category, is_image_or_video) + 1] AS level,
       category, is_image_or_video, count(*) AS posts,
       sum(follower_count)::BIGINT AS followers_sum, avg(follower_count) AS followers_avg,
       avg(tag_list_count) FILTER (tag_list_count >= 0) AS tags_avg,
       count(*) FILTER (downloaded = 1) AS downloaded_posts
FROM batch_posts
GROUP BY CUBE (category, is_image_or_video)
HAVING count(*) > 0
