SELECT log_offset, unique_id, reason, if(reason = 'repeat', first_offset, NULL) AS kept_offset
FROM {{refused_messages}}
