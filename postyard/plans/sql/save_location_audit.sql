SELECT substr(save_location, 1, 15) AS prefix,
       count(*) AS row_count,
       count(*) FILTER (substr(save_location, 16, 1) = '/') AS paths,
       count(*) FILTER (length(save_location) <= 15) AS emptied,
       row_count - paths - emptied AS damaged,
       min(save_location) AS example
FROM source_posts
WHERE save_location IS NOT NULL
GROUP BY prefix
