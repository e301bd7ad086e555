-- uses: addressed_persons, dispatch_name_parts
-- then: member_facts
WITH r AS (
    SELECT * REPLACE (dis_id::VARCHAR AS dis_id, person_row_id::VARCHAR AS person_row_id) FROM addressed_persons
),
people AS (
    SELECT *, coalesce(officerid, person_row_id) AS id
    FROM r JOIN dispatch_name_parts ON name = oname WHERE NOT is_organisation
)
SELECT 'calls' AS set_name, [dis_id] AS ends, osq FROM r
UNION ALL BY NAME SELECT 'addresses' AS set_name, [address_id] AS ends, street, intersection, city FROM r
UNION ALL BY NAME
SELECT 'person_contacts' AS set_name, [person_row_id] AS ends, unnest([ophone, cellphone]) AS phone
FROM r
UNION ALL BY NAME SELECT 'address_in' AS set_name, [address_id, dis_id] AS ends FROM r
UNION ALL BY NAME
SELECT 'people' AS set_name, [id] AS ends, given, surname, ssn, mni_no, osex, orace, ethnicity, eyes, hair,
       CASE WHEN regexp_full_match(dob, '.{19}(\.\d+)?') THEN leading_date(dob) END AS dob,
       whole(height) AS height, whole(weight) AS weight
FROM people
UNION ALL BY NAME SELECT 'people' AS set_name, [id] AS ends, unnest(middle) AS middle FROM people
UNION ALL BY NAME SELECT 'personnel' AS set_name, [id] AS ends, badgenumber AS badge FROM people
UNION ALL BY NAME SELECT 'works_as' AS set_name, [id, id] AS ends FROM people
UNION ALL BY NAME SELECT 'contacted_at' AS set_name, [id, person_row_id] AS ends FROM people
UNION ALL BY NAME
SELECT 'appears_in' AS set_name, [id, dis_id] AS ends, whole(age) AS age, lower(juv) = 'true' AS juv,
       ['Victim', 'Witness', 'Suspect', 'Reported By', 'Other', 'Passenger', 'Driver', 'Driver Secured',
        'Passenger Secured', 'Secured Person'][1 + whole(regexp_extract(person_type, '^\d$'))] AS role
FROM people
