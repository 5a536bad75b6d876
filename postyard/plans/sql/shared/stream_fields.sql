{{post_fields}}, tag_list_clean, number_of_tags
