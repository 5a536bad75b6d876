WITH differing AS (
  SELECT unique_id, name
  FROM (SELECT COLUMNS(*)::VARCHAR FROM source_posts)
       UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (unique_id))))
  GROUP BY unique_id, name
  HAVING count(DISTINCT [value]) > 1
)
SELECT unique_id, row_count, variants,
       (SELECT coalesce(string_agg(name, ',' ORDER BY name), '')
        FROM differing d WHERE d.unique_id IS NOT DISTINCT FROM g.unique_id) AS differing_columns
FROM (SELECT unique_id, count(*) AS row_count, count(DISTINCT s) AS variants
      FROM source_posts s GROUP BY unique_id) g
WHERE row_count > 1 OR unique_id IS NULL
