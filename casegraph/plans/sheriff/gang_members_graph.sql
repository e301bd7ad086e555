-- uses: gang_export_clean
-- then: member_facts
WITH r AS (
    SELECT * REPLACE (cleaned(xref) AS xref, cleaned(gang_code) AS gang_code),
           cleaned(hasactivefelonywarrant) AS warrant_id,
           nullif(birth_city || '|' || birth_state, '|') AS birthplace_id,
           nullif(concat_ws('|', address_streetnumber, address_streetname, address_streetsuffix, address_streetunit,
                            address_city, address_state, address_zip), '||||||') AS home_id
    FROM gang_export_clean
)
SELECT 'people' AS set_name, [xref] AS ends, name_sur, name_given, name_middle, sex, race, birth_date FROM r
UNION ALL BY NAME SELECT 'gangs' AS set_name, [gang_code] AS ends, gang_name FROM r
UNION ALL BY NAME SELECT 'warrants' AS set_name, [warrant_id] AS ends FROM r
UNION ALL BY NAME SELECT 'birthplaces' AS set_name, [birthplace_id] AS ends, birth_city, birth_state FROM r
UNION ALL BY NAME SELECT 'homes' AS set_name, [home_id] AS ends, COLUMNS('^address_') FROM r
UNION ALL BY NAME SELECT 'member_of' AS set_name, [xref, gang_code] AS ends FROM r
UNION ALL BY NAME SELECT 'has_member' AS set_name, [gang_code, xref] AS ends FROM r
UNION ALL BY NAME SELECT 'lived_in' AS set_name, [xref, home_id] AS ends FROM r
UNION ALL BY NAME SELECT 'born_in' AS set_name, [xref, birthplace_id] AS ends FROM r
UNION ALL BY NAME SELECT 'has_warrant' AS set_name, [xref, warrant_id] AS ends FROM r
