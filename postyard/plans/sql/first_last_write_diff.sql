SELECT unique_id, count(*) AS messages, count(DISTINCT msg_value) AS distinct_payloads,
       min(log_offset) AS first_offset, max(log_offset) AS last_offset,
       first(follower_count ORDER BY log_offset) AS first_followers,
       last(follower_count ORDER BY log_offset) AS last_followers,
       first(content ORDER BY log_offset) IS DISTINCT FROM last(content ORDER BY log_offset)
         AS paths_differ
FROM (SELECT *, row({{post_fields}}) AS content FROM {{cleaned_posts}})
GROUP BY unique_id
HAVING count(*) > 1
