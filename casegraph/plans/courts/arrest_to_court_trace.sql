-- uses: clean_police_arrests, clean_court_cases, clean_court_charges, clean_prosecutor
SELECT *, CASE WHEN len(dispositions) > 0 THEN 'disposed' WHEN cases > 0 THEN 'filed' ELSE 'arrest_only' END AS stage
FROM (
    SELECT a.agency, arrest_number, count(DISTINCT "Case") AS cases, count(DISTINCT "DA Case #") AS referrals,
           all_values(Dispo) AS dispositions
    FROM (SELECT DISTINCT agency, arrest_number FROM clean_police_arrests) AS a
    LEFT JOIN clean_court_cases AS c ON c.Agency = a.agency AND c.ArrestorCitationNumber = a.arrest_number
    LEFT JOIN clean_prosecutor ON "Court Case #" = "Case"
    LEFT JOIN (SELECT DISTINCT ATN, Dispo FROM clean_court_charges) USING (ATN)
    WHERE a.agency IS NOT NULL AND arrest_number IS NOT NULL
    GROUP BY 1, 2
)
