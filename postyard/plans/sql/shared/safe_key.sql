'posts/'
|| regexp_replace(regexp_replace(replace(url_encode(unique_id), '~', '%7E'), '^_', '%5F'), '^[.]', '%2E')
|| '.json'
