SELECT {{msg_hour}} AS hour_start, category, count(*) AS messages,
       count(DISTINCT unique_id) AS posts, max(follower_count) AS max_followers
FROM {{cleaned_posts}}
GROUP BY ALL
