SELECT *, first(tag) OVER (PARTITION BY folded ORDER BY posts DESC, tag) AS preferred
FROM (SELECT tag, lower(trim(tag, ' ')) AS folded, count(*) AS posts FROM {{batch_tags}} GROUP BY ALL)
WHERE folded != ''
QUALIFY count(*) OVER (PARTITION BY folded) > 1
