-- uses: clean_people
SELECT first_name, last_name, iso_date(dob) AS birth_date, all_values("uuid") AS uuids, all_values(ssn) AS ssns,
       last_filled(sex) AS sex, last_filled(race) AS race, count(*) AS records
FROM clean_people
WHERE first_name IS NOT NULL AND last_name IS NOT NULL AND birth_date IS NOT NULL
GROUP BY 1, 2, 3
