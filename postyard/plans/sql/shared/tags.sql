list_filter(list_distinct(string_split(tag_list, ',')), lambda piece: piece != '')
