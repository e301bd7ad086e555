-- uses: clean_city_jail
-- The result of city_jail_rows_load without its surrogate guid.
SELECT record_id, cleaned(string_split(Name, ',')[2]) AS first_name, cleaned(string_split(Name, ',')[1]) AS last_name,
       "Date of Birth" AS born, "Date Booked" AS booked, "Date Released" AS released
FROM clean_city_jail
