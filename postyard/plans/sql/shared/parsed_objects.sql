(SELECT *, {{parsed_fields}}
 FROM (SELECT *, {{as_object}} AS obj FROM (SELECT *, body AS payload FROM archive_objects)))
