-- uses: clean_jail_bookings, clean_health_visits, clean_police_arrests
-- Every row that has a person id, with the parts of its signature and whether they make one.
SELECT *, coalesce(surname <> 'UNKNOWN' AND given IS NOT NULL AND born IS NOT NULL, false) AS signed
FROM (
    SELECT 'jail' AS system, mni_no AS id, jail_id AS contact, upper(words_of(string_split(jname, ',')[2])[1]) AS given,
           upper(cleaned(string_split(jname, ',')[1])) AS surname, us_date(dob) AS born, us_date(date_in) AS recorded
    FROM clean_jail_bookings
    UNION ALL
    SELECT 'health', subject_id, visit_id, upper(firstname), upper(lastname), iso_date(birthdate), iso_date(visitdate)
    FROM clean_health_visits
    UNION ALL
    SELECT 'police', agency || '-' || suspect_id, md5(agency) || arrest_number, upper(firstname), upper(lastname),
           short_us_date(dateofbirth), export_date
    FROM clean_police_arrests
)
WHERE id IS NOT NULL
