SELECT tag_list_count, count(*) AS posts, count(follower_count) AS known,
       avg(follower_count) AS mean_followers,
       quantile_cont(follower_count::DOUBLE, 0.5) AS median_followers,
       quantile_cont(follower_count::DOUBLE, 0.9) AS p90_followers
FROM batch_posts
GROUP BY tag_list_count
