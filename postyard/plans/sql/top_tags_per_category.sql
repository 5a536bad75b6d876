WITH uses AS (
  SELECT category, total, unnest({{tags}}) AS tag
  FROM (SELECT *, count(*) OVER (PARTITION BY category) AS total FROM stream_posts)
)
SELECT category, (row_number() OVER (PARTITION BY category ORDER BY posts DESC, tag))::INT AS position,
       tag, posts, posts / total AS share
FROM (SELECT category, total, tag, count(*) AS posts FROM uses GROUP BY ALL)
QUALIFY position <= 10
