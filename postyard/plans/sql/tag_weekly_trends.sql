WITH weekly AS (
  SELECT date_trunc('week', msg_day)::DATE AS week_start, tag, count(DISTINCT unique_id) AS posts
  FROM (SELECT unique_id, msg_day, unnest({{tags}}) AS tag FROM {{cleaned_posts}})
  GROUP BY ALL
),
gains AS (
  SELECT this.*, coalesce(earlier.posts, 0) AS previous_posts, this.posts - previous_posts AS gain
  FROM weekly this
  LEFT JOIN weekly earlier ON earlier.tag = this.tag AND earlier.week_start = this.week_start - 7
)
SELECT week_start,
       (row_number() OVER (PARTITION BY week_start ORDER BY gain DESC, tag))::INT AS position,
       tag, posts, previous_posts, gain
FROM gains
QUALIFY position <= 20
