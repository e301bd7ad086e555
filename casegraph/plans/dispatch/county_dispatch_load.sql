-- uses: dispatch_staff_graph, dispatch_call_graph, dispatch_unit_graph, dispatch_person_graph, dispatch_vehicle_graph
WITH facts AS (
    FROM dispatch_staff_graph UNION FROM dispatch_call_graph UNION FROM dispatch_unit_graph
    UNION FROM dispatch_person_graph UNION FROM dispatch_vehicle_graph
), each_member AS (
    SELECT set_name, id, target, count(value) AS held, count(DISTINCT property) AS properties FROM facts GROUP BY ALL
)
SELECT
    set_name,
    CASE WHEN target IS NULL THEN 'entity' ELSE 'edge' END AS kind,
    count(*) AS members,
    sum(held)::BIGINT AS property_values,
    count(*) FILTER (held > properties) AS multi_valued
FROM each_member GROUP BY ALL
