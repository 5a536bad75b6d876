* REPLACE (substr(save_location, 16) AS save_location, {{follower_number}} AS follower_count),
string_split(tag_list, ',') AS tag_list_clean,
coalesce(len(string_split(tag_list, ',')), -1)::INT AS number_of_tags
