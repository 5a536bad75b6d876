WITH uses AS (SELECT unique_id, msg_time, unnest({{tags}}) AS tag FROM {{cleaned_posts}}),
windows AS (
  SELECT unique_id, tag,
         to_timestamp((floor(epoch(msg_time) / 21600) - unnest([0, 1, 2, 3])) * 21600) AS window_start
  FROM uses
)
SELECT window_start,
       (row_number() OVER (PARTITION BY window_start ORDER BY posts DESC, tag))::INT AS position,
       tag, posts
FROM (SELECT window_start, tag, count(DISTINCT unique_id) AS posts FROM windows GROUP BY ALL)
QUALIFY position <= 5
