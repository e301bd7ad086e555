-- uses: clean_court_cases, clean_court_charges
-- then: member_facts
WITH r AS (
    SELECT *, words_of("Defendant Name") AS parts,
           base64(encode("Defendant Name")) || '|' || base64(encode(Gender)) || '|' || base64(encode(Race)) || '|'
           || base64(encode(DOB)) AS defendant
    FROM clean_court_cases
)
SELECT 'defendants' AS set_name, [defendant] AS ends, Gender, Race, short_us_date(DOB) AS DOB, parts[1] AS given,
       parts[-1] AS surname, CASE WHEN len(parts) >= 3 THEN parts[2] END AS middle
FROM r
UNION ALL BY NAME SELECT 'cases' AS set_name, ["Case"] AS ends, ATN FROM r
UNION ALL BY NAME SELECT 'charges' AS set_name, [ATN] AS ends FROM r
UNION ALL BY NAME
SELECT 'charges' AS set_name, [ATN] AS ends, short_us_date("Incident Date") AS "Incident Date",
       short_us_date("Referral Date") AS "Referral Date", Description, Severity, Plea, Dispo, "Charge Status"
FROM clean_court_charges
UNION ALL BY NAME SELECT 'person_in' AS set_name, [defendant, "Case"] AS ends FROM r
UNION ALL BY NAME SELECT 'charge_in' AS set_name, [ATN, "Case"] AS ends FROM r
UNION ALL BY NAME SELECT 'charged_with' AS set_name, [ATN, defendant] AS ends FROM r
