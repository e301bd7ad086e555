-- The facts of the table "members": a set name, "ends" (an entity's id, or an edge's two), then its properties.
WITH present AS (
    SELECT set_name, ends[1]::VARCHAR AS id, ends[2]::VARCHAR AS target, COLUMNS(* EXCLUDE (set_name, ends))::VARCHAR
    FROM members
    WHERE list_count(ends) = len(ends)
)
SELECT set_name, id, target, property, cleaned(value) AS value
FROM (UNPIVOT present ON COLUMNS(* EXCLUDE (set_name, id, target)) INTO NAME property VALUE value)
WHERE cleaned(value) IS NOT NULL
UNION
SELECT set_name, id, target, NULL, NULL FROM present
