-- uses: clean_town_arrests, clean_town_offenses, race_codes
-- then: member_facts
WITH reports AS (
    SELECT *, true AS arrested, 'Arrestee' AS PersonType FROM clean_town_arrests
    UNION ALL BY NAME SELECT *, false AS arrested FROM clean_town_offenses
), r AS (
    SELECT *, cleaned(regexp_split_to_array(casenum, '-[A-Za-z]')[1]) AS incident,
           coalesce(StreetNum, 'null') || ' '
                || coalesce(StreetName, 'null') || ' ' || coalesce(City, 'null')
                || ', ' || coalesce(State, 'null') AS address
    FROM reports LEFT JOIN race_codes ON feed = 'town_arrests' AND code = race
)
SELECT 'incidents' AS set_name, [incident] AS ends, casenum, ibrcode, compact_date(reporteddate) AS reporteddate FROM r
UNION ALL BY NAME SELECT 'addresses' AS set_name, [address] AS ends, City, State FROM r
UNION ALL BY NAME
SELECT if(arrested, 'arrestees', 'involved') AS set_name, [SSN] AS ends, lastname, firstname, compact_date(DOB) AS DOB,
       Sex AS sex, term AS race, PersonType AS persontype
FROM r
UNION ALL BY NAME SELECT 'occurred_at' AS set_name, [incident, address] AS ends FROM r
UNION ALL BY NAME SELECT if(arrested, 'appears_in', 'involved_in') AS set_name, [SSN, incident] AS ends FROM r
UNION ALL BY NAME
SELECT 'arrested_in' AS set_name, [SSN, incident] AS ends, casenum, ibrcode, TypeOfArrest FROM r WHERE arrested
