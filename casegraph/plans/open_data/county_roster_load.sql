-- uses: clean_county_roster
SELECT
    forenames[1] AS first_name,
    cleaned(string_split(Name, ',')[1]) AS last_name,
    month_name_date("Date of Birth") AS birth_date,
    all_values(nullif(array_to_string(forenames[2:], ' '), '')) AS middle_names,
    all_values("Jail ID") AS jail_ids,
    all_values(month_name_date("Date Booked")) AS booked,
    all_values(month_name_date("Date Released")) AS released,
    all_values("Statute No") AS statutes,
    all_values("Charge Desc") AS charges
FROM (SELECT *, words_of(string_split(Name, ',')[2]) AS forenames FROM clean_county_roster)
WHERE first_name IS NOT NULL AND last_name IS NOT NULL AND birth_date IS NOT NULL
GROUP BY 1, 2, 3
