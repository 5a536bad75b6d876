WITH all_uses AS {{stream_tags}},
total AS (SELECT count(DISTINCT unique_id) AS tagged, greatest(3, tagged / 1000) AS needed FROM all_uses),
uses AS (SELECT * FROM all_uses QUALIFY count(*) OVER (PARTITION BY tag) >= (SELECT needed FROM total)),
twos AS (
  SELECT unique_id, s.tag || ',' || u.tag AS tags, u.tag
  FROM uses s JOIN uses u USING (unique_id) WHERE u.tag > s.tag
  QUALIFY count(*) OVER (PARTITION BY s.tag, u.tag) >= (SELECT needed FROM total)
),
threes AS (
  SELECT unique_id, s.tags || ',' || u.tag AS tags, u.tag
  FROM twos s JOIN uses u USING (unique_id) WHERE u.tag > s.tag
  QUALIFY count(*) OVER (PARTITION BY s.tags, u.tag) >= (SELECT needed FROM total)
),
fours AS (
  SELECT unique_id, s.tags || ',' || u.tag AS tags, u.tag
  FROM threes s JOIN uses u USING (unique_id) WHERE u.tag > s.tag
  QUALIFY count(*) OVER (PARTITION BY s.tags, u.tag) >= (SELECT needed FROM total)
)
SELECT tags AS tag_set, len(string_split(tags, ','))::INT AS set_size, count(*) AS posts,
       count(*) / (SELECT tagged FROM total) AS support
FROM (FROM twos UNION ALL FROM threes UNION ALL FROM fours)
GROUP BY tags
