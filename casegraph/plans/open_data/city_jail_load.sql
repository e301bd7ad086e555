-- uses: clean_city_jail
SELECT *, count(*) AS records
FROM (
    SELECT cleaned(string_split(Name, ',')[2]) AS first_name, cleaned(string_split(Name, ',')[1]) AS last_name,
           month_name_date("Date of Birth") AS birth_date, "Date Booked" AS booked, "Date Released" AS released
    FROM clean_city_jail
)
WHERE COLUMNS(*) IS NOT NULL GROUP BY ALL
