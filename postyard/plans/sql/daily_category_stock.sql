WITH sends AS (SELECT unique_id, log_offset, msg_day, category, follower_count FROM {{cleaned_posts}}),
states AS (
  SELECT report_day, category, follower_count
  FROM (SELECT DISTINCT msg_day AS report_day FROM sends) JOIN sends ON msg_day <= report_day
  QUALIFY log_offset = max(log_offset) OVER (PARTITION BY report_day, unique_id)
)
SELECT report_day, category, count(*) AS posts, coalesce(sum(follower_count), 0)::BIGINT AS followers
FROM states
GROUP BY ALL
