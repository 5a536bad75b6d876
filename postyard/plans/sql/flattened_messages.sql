SELECT log_offset, {{post_fields}} FROM {{parsed_messages}}
