-- uses: clean_jail_bookings
SELECT jail_id, mni_no, 'Arrest' AS role, arrest_officer_id AS id, arrest_badge AS badge, arrest_officer AS name
FROM clean_jail_bookings
UNION SELECT jail_id, mni_no, 'Search', search_officer_id, search_badge, search_officer FROM clean_jail_bookings
UNION SELECT jail_id, mni_no, 'Release', release_officer_id, release_badge, release_officer FROM clean_jail_bookings
UNION
SELECT jail_id, mni_no, 'Transport', transport_officer_id, transport_badge, transport_officer FROM clean_jail_bookings
