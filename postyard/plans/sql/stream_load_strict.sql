SELECT log_offset, unique_id, reason,
       (SELECT count(*) FROM post_messages m WHERE m.log_offset < v.log_offset) AS messages_before,
       (SELECT count(*) FROM post_messages m WHERE m.log_offset >= v.log_offset) AS messages_blocked
FROM (SELECT * FROM {{refused_messages}} ORDER BY log_offset LIMIT 1) v
