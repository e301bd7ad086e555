-- uses: clean_court_cases, clean_court_charges
SELECT
    ATN AS atn,
    CASE WHEN count(record_id) = 0 THEN 'stub' WHEN count(was_stored) = 0 THEN 'inserted' ELSE 'filled' END AS outcome,
    last_filled(short_us_date("Incident Date")) AS incident_date,
    last_filled(short_us_date("Referral Date")) AS referral_date,
    last_filled(Plea) AS plea,
    last_filled(Dispo) AS disposition,
    last_filled("Charge Status") AS status,
    all_values(Description) AS descriptions
FROM (FROM clean_court_charges UNION ALL BY NAME SELECT ATN, true AS was_stored FROM clean_court_cases)
WHERE ATN IS NOT NULL GROUP BY ATN
