-- uses: clean_police_arrests
-- then: member_facts
WITH r AS (
    SELECT *, agency || '-' || suspect_id AS suspect, agency || '-' || arrest_number AS arrest FROM clean_police_arrests
)
SELECT 'suspects' AS set_name, [suspect] AS ends, firstname, lastname, gender, race, ethnicity,
       short_us_date(dateofbirth) AS dateofbirth
FROM r
UNION ALL BY NAME
SELECT 'arrests' AS set_name, [arrest] AS ends, short_us_moment(arrestdate) + INTERVAL 6 HOUR AS arrestdate,
       short_us_moment(incidentdate) + INTERVAL 6 HOUR AS incidentdate, offense, statute, badge, arresttype,
       incident_address
FROM r
UNION ALL BY NAME SELECT 'arrested_in' AS set_name, [suspect, arrest] AS ends FROM r
