SELECT object_key, file_name, strlen(body) AS size_bytes, modified_at,
       if(file_name IS NULL, NULL, count(*) OVER (PARTITION BY file_name)) AS same_name,
       count(*) OVER () AS total_objects
FROM (SELECT *, string_split(object_key, '/')[2] AS file_name FROM archive_objects)
WHERE object_key != 'posts/'
