-- uses: clean_service_calls
SELECT *, count(*) AS records
FROM (
    SELECT "CALL FOR SERVICE" AS call_number,
           cleaned(regexp_extract(NAME, '(?s)^(.+),[ \t](.*)$', 2)) AS first_name,
           cleaned(regexp_extract(NAME, '(?s)^(.+),[ \t](.*)$', 1)) AS last_name,
           short_us_date(DOB) AS birth_date, "PERSON TYPE" AS involvement, ADDRESS AS address,
           "TYPE OF CALL" AS call_type, "CLEARED BY" AS resolution
    FROM clean_service_calls
)
WHERE COLUMNS(*) IS NOT NULL GROUP BY ALL
