WITH numbered AS (
  SELECT log_offset,
         (row_number() OVER (ORDER BY log_offset) - 1) // (50 * ((count(*) OVER () + 399) // 400))
           AS batch_no,
         unique_id IS NOT NULL AND log_offset = min(log_offset) OVER (PARTITION BY unique_id) AS is_new
  FROM {{parsed_messages}}
)
SELECT batch_no, min(log_offset) AS first_offset, max(log_offset) AS last_offset,
       count(*) AS messages, count(*) FILTER (is_new) AS inserted
FROM numbered
GROUP BY batch_no
