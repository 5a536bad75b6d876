WITH sightings AS (
  SELECT unique_id, 'source' AS stage FROM source_posts
  UNION ALL SELECT obj ->> 'unique_id', 'requests' FROM {{request_objects}}
  UNION ALL SELECT unique_id, 'log' FROM {{parsed_messages}}
  UNION ALL SELECT unique_id, 'archive' FROM {{parsed_objects}}
  UNION ALL SELECT unique_id, 'batch' FROM batch_posts
  UNION ALL SELECT unique_id, 'stream' FROM stream_posts
),
flags AS (
  SELECT unique_id,
         bool_or(stage = 'source') AS in_source, bool_or(stage = 'requests') AS in_requests,
         bool_or(stage = 'log') AS in_log, bool_or(stage = 'archive') AS in_archive,
         bool_or(stage = 'batch') AS in_batch, bool_or(stage = 'stream') AS in_stream
  FROM sightings WHERE unique_id IS NOT NULL GROUP BY unique_id
)
SELECT * EXCLUDE (unique_id), count(*) AS posts, min(unique_id) AS example_id FROM flags GROUP BY ALL
