-- uses: clean_prosecutor
-- The result of prosecutor_cases_load without its surrogate defendant_id.
WITH split AS (
    SELECT *, words_of("Defendant Name") AS parts, ['Jr', 'Jr.', 'JR', 'JR.'] AS junior,
           ['Sr', 'Sr.', 'SR', 'SR.'] AS senior
    FROM clean_prosecutor
), r AS (SELECT *, [w FOR w IN parts[2:] IF NOT list_contains(junior || senior, w)] AS forenames FROM split)
SELECT
    record_id, "DA Case #" AS case_number, "DA Case Status" AS status, "Ref Agency" AS agency,
    "Court Case #" AS court_case, "Defendant Gender" AS sex,
    short_us_date("Ref Date") AS referral_date,
    short_us_date("Defendant DOB") AS birth_date,
    "Ref Date" IS NOT NULL AND referral_date IS NULL AS bad_date,
    nullif(replace(parts[1], ',', '') || CASE WHEN list_has_any(parts[2:], junior) THEN ' Jr'
                                              WHEN list_has_any(parts[2:], senior)
                                                  THEN ' Sr' ELSE '' END, '') AS surname,
    forenames[1] AS given,
    nullif(array_to_string(forenames[2:], ' '), '') AS middle
FROM r
