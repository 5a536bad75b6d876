(SELECT *, {{parsed_fields}}
 FROM (SELECT *, {{as_object}} AS obj
       FROM (SELECT *, timezone('UTC', msg_time)::DATE AS msg_day, TRY(decode(msg_value)) AS payload
             FROM post_messages)))
