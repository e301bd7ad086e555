-- uses: addressed_persons
WITH named AS (
    SELECT *, ['Victim', 'Witness', 'Suspect', 'Reported By', 'Other', 'Passenger', 'Driver', 'Driver Secured',
               'Passenger Secured', 'Secured Person'][1 + whole(regexp_extract(person_type, '^\d$'))] AS role
    FROM addressed_persons WHERE names_organisation(oname)
)
SELECT upper(oname) AS organisation, all_values(oname) AS spellings,
       count(DISTINCT coalesce(officerid, person_row_id::VARCHAR)) AS parties,
       all_values(dis_id) AS calls, all_values(role) AS roles, all_values(address_id) AS addresses
FROM named GROUP BY organisation
