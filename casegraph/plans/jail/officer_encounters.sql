-- uses: clean_jail_bookings, clean_jail_charges
WITH met AS (
    SELECT mni_no AS subject_id, jail_id, us_date(date_in) AS day,
           unnest(['arrest', 'search', 'release', 'transport']) AS role,
           unnest([arrest_officer_id, search_officer_id, release_officer_id, transport_officer_id]) AS officer_id
    FROM clean_jail_bookings
)
SELECT subject_id, officer_id, jail_id, role, all_values(day) AS booked_on, all_values(charge) AS charges,
       count(*) OVER (PARTITION BY subject_id, officer_id) AS parallel_edges
FROM met LEFT JOIN clean_jail_charges USING (jail_id)
WHERE subject_id IS NOT NULL AND officer_id IS NOT NULL AND jail_id IS NOT NULL
GROUP BY subject_id, officer_id, jail_id, role
