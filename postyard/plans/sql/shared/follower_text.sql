regexp_replace(replace(replace(follower_count, 'k', '000'), 'M', '000000'),
               '^[[:space:]]+|[[:space:]]+$', '', 'g')
