SELECT object_key, {{post_fields}} FROM {{parsed_objects}}
