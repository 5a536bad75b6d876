unique_id, category, title, description, index AS index_var, follower_count, tag_list,
is_image_or_video, image_src, downloaded, save_location, number_of_tags AS tag_list_count
