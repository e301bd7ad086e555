-- uses: clean_health_visits
-- then: member_facts
WITH r AS (
    SELECT * REPLACE (iso_date(birthdate) AS birthdate, iso_date(visitdate) AS visitdate,
        iso_date(lastused) AS lastused),
           'PERSON-' || subject_id AS patient, 'ASSESSMENT-' || visit_id AS assessment
    FROM clean_health_visits
)
SELECT 'patients' AS set_name, [patient] AS ends, firstname, lastname, sex, race, ethnicity, birthdate FROM r
UNION ALL BY NAME
SELECT 'admissions' AS set_name, [visit_id] AS ends, visitdate, lastused, drugtype, drugroute, seizure, chestpain, npi,
       medication, age, provider
FROM r
UNION ALL BY NAME
SELECT 'assessments' AS set_name, [assessment] AS ends, visitdate, provider, visitreason, symptoms, drugpresent,
       temperature, bloodpressure
FROM r
UNION ALL BY NAME SELECT 'appears_in' AS set_name, [patient, visit_id] AS ends FROM r
UNION ALL BY NAME SELECT 'visited_in' AS set_name, [patient, assessment] AS ends FROM r
