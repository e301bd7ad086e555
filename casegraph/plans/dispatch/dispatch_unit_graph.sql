-- uses: clean_dispatch_units, dispatch_name_parts
-- then: member_facts
WITH r AS (
    SELECT * REPLACE (
        dis_id::VARCHAR AS dis_id,
        strftime(timedisp, '%H:%M:%S') AS timedisp, strftime(timeenroute, '%H:%M:%S') AS timeenroute,
        strftime(timearr, '%H:%M:%S') AS timearr, strftime(timecomp, '%H:%M:%S') AS timecomp
    )
    FROM clean_dispatch_units LEFT JOIN dispatch_name_parts ON name = unit_name
),
vehicles AS (
    SELECT *, unit_name || ' ' || coalesce(timedisp, 'null') || ' ' || coalesce(timecomp, 'null') AS unit_id
    FROM r WHERE is_organisation
),
officers AS (FROM r WHERE is_organisation IS NOT true)
SELECT 'calls' AS set_name, [dis_id] AS ends, dispatch_type_id, type_id, tripnumber, case_num, disposition,
       whole(type_priority) AS type_priority, timedisp, timeenroute, timearr, timecomp
FROM r
UNION ALL BY NAME SELECT 'units' AS set_name, [unit_id] AS ends, unit_name FROM vehicles
UNION ALL BY NAME
SELECT 'unit_in' AS set_name, [unit_id, dis_id] AS ends, timedisp, timeenroute, timearr, timecomp FROM vehicles
UNION ALL BY NAME SELECT 'people' AS set_name, [officerid] AS ends, given, surname FROM officers
UNION ALL BY NAME SELECT 'people' AS set_name, [officerid] AS ends, unnest(middle) AS middle FROM officers
UNION ALL BY NAME SELECT 'personnel' AS set_name, [officerid] AS ends, badge FROM officers
UNION ALL BY NAME SELECT 'works_as' AS set_name, [officerid, officerid] AS ends FROM officers
UNION ALL BY NAME SELECT 'appears_in' AS set_name, [officerid, dis_id] AS ends FROM officers
