WITH loaded AS (SELECT {{batch_fields}}, log_offset FROM {{last_posts}})
SELECT * FROM loaded
UNION ALL BY NAME
SELECT * FROM batch_posts ANTI JOIN loaded USING (unique_id)
