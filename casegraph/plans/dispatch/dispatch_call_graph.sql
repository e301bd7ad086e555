-- uses: addressed_calls, dispatch_name_parts
-- then: member_facts
WITH r AS (SELECT * REPLACE (dis_id::VARCHAR AS dis_id, zone_id::VARCHAR AS zone_id) FROM addressed_calls),
staff AS (
    SELECT dis_id, assignedofficerid AS id, 'Officer' AS title, given, surname, badge, [] AS middle
    FROM r LEFT JOIN dispatch_name_parts ON name = assigned_officer
    UNION ALL
    SELECT dis_id, operator_name, 'Operator', given, surname, NULL, middle
    FROM r LEFT JOIN dispatch_name_parts ON name = operator_name
)
SELECT 'calls' AS set_name, [dis_id] AS ends, dis_no, callforserviceid, case_number, howreported, type_id, type_class,
       priority, clearedby, dis_ori, cfs_fire, cfs_ems, cfs_datetime::DATE AS received,
       upper(dayname(cfs_datetime)) AS weekday
FROM r
UNION ALL BY NAME SELECT 'zones' AS set_name, [zone_id] AS ends, dis_zone, subzone FROM r
UNION ALL BY NAME
SELECT 'addresses' AS set_name, [address_id] AS ends, street, intersection, city, place_name,
       CASE WHEN decimal_of(latitude) IS NOT NULL THEN latitude END AS latitude,
       CASE WHEN decimal_of(longitude) IS NOT NULL THEN longitude END AS longitude
FROM r
UNION ALL BY NAME SELECT 'call_contacts' AS set_name, [dis_id] AS ends, phone_of(lphone) AS phone FROM r
UNION ALL BY NAME SELECT 'people' AS set_name, [id] AS ends, given, surname FROM staff
UNION ALL BY NAME SELECT 'people' AS set_name, [id] AS ends, unnest(middle) AS middle FROM staff
UNION ALL BY NAME SELECT 'personnel' AS set_name, [id] AS ends, title, badge FROM staff
UNION ALL BY NAME SELECT 'occurred_at' AS set_name, [dis_id, address_id] AS ends FROM r
UNION ALL BY NAME SELECT 'zoned_within' AS set_name, [dis_id, zone_id] AS ends FROM r
UNION ALL BY NAME SELECT 'contact_given' AS set_name, [dis_id, dis_id] AS ends FROM r
UNION ALL BY NAME SELECT 'received_by' AS set_name, [dis_id, operator_name] AS ends FROM r
UNION ALL BY NAME SELECT 'appears_in' AS set_name, [id, dis_id] AS ends FROM staff
UNION ALL BY NAME SELECT 'works_as' AS set_name, [id, id] AS ends FROM staff
