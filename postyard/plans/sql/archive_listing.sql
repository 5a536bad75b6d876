SELECT object_key, string_split(object_key, '/')[2] AS file_name
FROM archive_objects
WHERE object_key != 'posts/'
