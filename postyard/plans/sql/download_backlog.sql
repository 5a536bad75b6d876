WITH located AS (
  SELECT *, if(starts_with(save_location, '/'),
               list_filter(string_split(save_location, '/'), lambda piece: piece != ''), []) AS pieces
  FROM batch_posts
)
SELECT if(depth = 0, '', '/' || array_to_string(pieces[1:depth], '/')) AS folder, depth::INT AS depth,
       count(*) AS posts,
       count(*) FILTER (downloaded IS DISTINCT FROM 1) AS pending,
       count(DISTINCT image_src)
         FILTER (downloaded IS DISTINCT FROM 1 AND starts_with(image_src, 'https://')) AS pending_images
FROM (SELECT *, unnest(range(least(len(pieces), 1), len(pieces) + 1)) AS depth FROM located)
GROUP BY ALL
