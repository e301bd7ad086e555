-- uses: clean_dispatch_staff, dispatch_name_parts
-- then: member_facts
SELECT 'personnel' AS set_name, [officerid] AS ends, title, ori,
       CASE WHEN lower(s.employeeid[:2]) = 'x_' THEN s.employeeid[3:] ELSE s.employeeid END AS employeeid,
       CASE WHEN lower(s.employeeid[:2]) = 'x_' THEN 'inactive' WHEN s.employeeid IS NOT NULL
           THEN 'active' END AS status
FROM clean_dispatch_staff AS s
UNION ALL BY NAME
SELECT 'people' AS set_name, [systemuserid] AS ends, f.given, l.surname
FROM clean_dispatch_staff
LEFT JOIN dispatch_name_parts AS f ON f.name = firstname
LEFT JOIN dispatch_name_parts AS l ON l.name = lastname
UNION ALL BY NAME SELECT 'works_as' AS set_name, [systemuserid, officerid] AS ends FROM clean_dispatch_staff
