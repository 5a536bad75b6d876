(SELECT *,
        CASE WHEN kind = 'BOOLEAN' THEN (literal = 'true')::INT
             ELSE trunc(TRY_CAST(literal AS DOUBLE)) END AS number,
        CASE WHEN kind IS NULL THEN 'missing'
             WHEN kind = 'NULL' THEN 'null'
             WHEN kind IN ('ARRAY', 'OBJECT') THEN 'wrong_type'
             WHEN field NOT IN ('index', 'downloaded') THEN NULL
             WHEN kind = 'VARCHAR' AND NOT regexp_full_match(literal, ' *[+-]?[0-9]+ *') THEN 'wrong_type'
             WHEN number NOT BETWEEN -2147483648 AND 2147483647 THEN 'out_of_range' END AS reason,
        CASE WHEN field IN ('index', 'downloaded') THEN TRY_CAST(number AS INT)::VARCHAR
             WHEN kind = 'BOOLEAN' THEN if(literal = 'true', 'True', 'False')
             ELSE literal END AS coerced
 FROM (SELECT request_id, received_at, field, json_type(obj, field) AS kind, obj ->> field AS literal
       FROM (SELECT *, unnest({{field_names}}) AS field FROM {{request_objects}} WHERE obj IS NOT NULL)))
