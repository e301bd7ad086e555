-- uses: raw_intake, raw_town_arrests, raw_arrest_log, race_codes
WITH met AS (
    SELECT 'intake' AS feed, trimmed(race) AS code FROM raw_intake
    UNION ALL SELECT 'town_arrests', trimmed(race) FROM raw_town_arrests
    UNION ALL SELECT 'arrest_log', trimmed(regexp_extract(trimmed(sex_race), '(?s)^.* - (.*)$', 1)) FROM raw_arrest_log
)
SELECT feed, code, term IS NOT NULL AS listed, term AS race,
       CASE WHEN term IS NOT NULL AND code IN ('HSP', 'HISPANIC') THEN 'hispanic' END AS ethnicity, count(*) AS records
FROM met LEFT JOIN race_codes USING (feed, code)
GROUP BY feed, code, term
