SELECT count(*) AS objects FROM archive_objects WHERE object_key != 'posts/'
