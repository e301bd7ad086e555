-- uses: clean_arrest_log, arrestee_fields_parse
-- then: member_facts
WITH r AS (
    SELECT *, Name || ' ' || DOB AS suspect, 'LPD-' || "Case Number" AS incident,
           year_first_date(arr_date) + clock_time("Time") AS wall_clock
    FROM clean_arrest_log JOIN arrestee_fields_parse USING (record_id)
)
SELECT 'suspects' AS set_name, [suspect] AS ends, given, middle, surname, sex, race, ethnicity, height_in, weight_lb,
       year_first_date(DOB) AS DOB
FROM r
UNION ALL BY NAME SELECT 'suspects' AS set_name, [suspect] AS ends, unnest(suffixes) AS suffixes FROM r
UNION ALL BY NAME SELECT 'addresses' AS set_name, [incident_address] AS ends FROM r
UNION ALL BY NAME SELECT 'incidents' AS set_name, [incident] AS ends, incident_address FROM r
UNION ALL BY NAME SELECT 'offenses' AS set_name, ['LPD-' || bookingnum] AS ends, Charge FROM r
UNION ALL BY NAME SELECT 'occurred_at' AS set_name, [incident, incident_address] AS ends FROM r
UNION ALL BY NAME
SELECT 'arrested_in' AS set_name, [suspect, incident] AS ends, bookingnum, Charge, type_charge, arrest_address,
       from_new_york(wall_clock) AS arrested
FROM r
