SELECT log_offset, unique_id FROM {{first_posts}} ANTI JOIN stream_posts USING (unique_id)
