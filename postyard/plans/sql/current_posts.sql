SELECT {{batch_fields}} FROM {{last_posts}}
