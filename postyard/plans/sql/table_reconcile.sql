WITH compared AS (
  SELECT unique_id, b.unique_id IS NOT NULL AS in_batch, s.unique_id IS NOT NULL AS in_stream,
         b.follower_count::BIGINT - s.follower_count AS follower_gap,
         concat_ws(',',
           if(b.category IS DISTINCT FROM s.category, 'category', NULL),
           if(b.description IS DISTINCT FROM s.description, 'description', NULL),
           if(b.downloaded IS DISTINCT FROM s.downloaded, 'downloaded', NULL),
           if(b.follower_count IS DISTINCT FROM s.follower_count, 'follower_count', NULL),
           if(b.image_src IS DISTINCT FROM s.image_src, 'image_src', NULL),
           if(b.index_var IS DISTINCT FROM s.index, 'index', NULL),
           if(b.is_image_or_video IS DISTINCT FROM s.is_image_or_video, 'is_image_or_video', NULL),
           if(b.save_location IS DISTINCT FROM s.save_location, 'save_location', NULL),
           if(b.tag_list IS DISTINCT FROM s.tag_list, 'tag_list', NULL),
           if(b.title IS DISTINCT FROM s.title, 'title', NULL)) AS differing
  FROM batch_posts b FULL JOIN stream_posts s USING (unique_id)
)
SELECT unique_id,
       CASE WHEN NOT in_stream THEN 'batch_only'
            WHEN NOT in_batch THEN 'stream_only'
            WHEN differing = '' THEN 'same'
            ELSE 'different' END AS status,
       if(in_batch AND in_stream, differing, NULL) AS differing_columns,
       follower_gap
FROM compared
