-- uses: raw_city_police, clean_city_police
-- then: member_facts
WITH r AS (
    SELECT *, 'Madison-' || "Jacket #" AS suspect, 'Madison-' || "Arrest #" AS arrest,
           try_strptime(regexp_extract("Time", '^(0?[1-9]|1[0-2]):[0-5]\d:[0-5]\d [AaPp][Mm]$'), '%I:%M:%S %p') AS clock
    FROM clean_city_police
    WHERE record_id IN (SELECT record_id FROM raw_city_police WHERE "Subject Type" = 'Suspect')
)
SELECT 'suspects' AS set_name, [suspect] AS ends, FirstName, LastName, Sex, Race, Ethnicty, us_date(DOB) AS DOB FROM r
UNION ALL BY NAME
SELECT 'arrests' AS set_name, [arrest] AS ends, Description, Address, ArrestType, IBM, Weapons,
       coalesce(us_date("Date"), short_us_date("Date")) + clock::TIME + INTERVAL 6 HOUR AS arrested
FROM r
UNION ALL BY NAME SELECT 'arrested_in' AS set_name, [suspect, arrest] AS ends FROM r
