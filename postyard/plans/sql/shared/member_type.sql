CASE json_type(obj, '/' || replace(replace(field, '~', '~0'), '/', '~1'))
     WHEN 'VARCHAR' THEN 'string'
     WHEN 'BIGINT' THEN 'integer'
     WHEN 'UBIGINT' THEN 'integer'
     WHEN 'DOUBLE' THEN 'float'
     WHEN 'BOOLEAN' THEN 'boolean'
     WHEN 'NULL' THEN 'null'
     WHEN 'ARRAY' THEN 'array'
     WHEN 'OBJECT' THEN 'object' END
