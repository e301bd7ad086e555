-- uses: newest_calls
WITH RECURSIVE walks AS (
    SELECT dis_id, [dis_id] AS path, parentdis_id AS parent FROM newest_calls
    UNION ALL
    SELECT w.dis_id, list_append(path, c.dis_id), c.parentdis_id
    FROM walks AS w JOIN newest_calls AS c ON c.dis_id = w.parent
    WHERE NOT list_contains(path, c.dis_id)
), ended AS (
    SELECT dis_id, path[-1] AS root_id, (len(path) - 1)::INTEGER AS depth,
           CASE WHEN parent IS NULL THEN 'rooted' ELSE 'broken' END AS status,
           count(*) OVER (PARTITION BY path[-1]) AS group_size
    FROM walks WHERE parent IS NULL OR parent NOT IN (SELECT dis_id FROM newest_calls)
)
SELECT dis_id, root_id, depth, coalesce(status, 'cycle') AS status, group_size
FROM newest_calls LEFT JOIN ended USING (dis_id)
