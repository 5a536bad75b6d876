row_number() OVER (PARTITION BY unique_id ORDER BY modified_at DESC, object_key DESC) = 1
