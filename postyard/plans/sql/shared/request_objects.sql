(SELECT *, {{as_object}} AS obj FROM (SELECT DISTINCT *, body AS payload FROM post_requests))
