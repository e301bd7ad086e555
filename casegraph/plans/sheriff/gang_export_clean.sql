-- uses: data_rows
SELECT record_id, cells[1] AS xref, cells[2] AS name_sur, cells[3] AS name_given, c[4] AS name_middle, c[5] AS sex,
       c[6] AS race, c[7] AS birth_date, c[8] AS gang_code, c[9] AS gang_name, c[10] AS birth_city,
           c[11] AS birth_state,
       c[12] AS address_streetnumber, c[13] AS address_streetname, c[14] AS address_streetsuffix,
       c[15] AS address_streetunit, c[16] AS address_city, c[17] AS address_state, c[18] AS address_zip,
       c[19] AS hasactivefelonywarrant
FROM (
    SELECT *, list_transform(cells, lambda written: regexp_replace(trimmed(written), '^NULL$', '')) AS c
    FROM data_rows WHERE feed = 'gangs'
)
