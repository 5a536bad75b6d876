SELECT log_offset, TRY(decode(msg_value)) AS value FROM post_messages
