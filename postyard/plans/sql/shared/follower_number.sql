CASE WHEN regexp_full_match({{follower_text}}, '[+-]?[.][0-9]*') THEN 0
     WHEN regexp_full_match({{follower_text}}, '[+-]?[0-9]+([.][0-9]*)?')
     THEN TRY_CAST(split_part({{follower_text}}, '.', 1) AS INT) END
