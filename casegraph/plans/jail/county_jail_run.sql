-- uses: clean_jail_bookings, clean_jail_charges, booking_officers, jail_photos_attach
SELECT
    subject_id,
    (SELECT count(DISTINCT jail_id) FROM clean_jail_bookings WHERE mni_no = s.subject_id) AS bookings,
    (
        SELECT count(DISTINCT charge_id) FROM clean_jail_bookings JOIN clean_jail_charges USING (jail_id)
        WHERE mni_no = s.subject_id
    ) AS charges,
    (SELECT count(DISTINCT id) FROM booking_officers WHERE mni_no = s.subject_id) AS officers,
    (SELECT count(DISTINCT nullif(mugshot, ''))
        FROM jail_photos_attach AS p WHERE p.subject_id = s.subject_id) AS photos
FROM (SELECT mni_no AS subject_id FROM clean_jail_bookings UNION SELECT subject_id FROM jail_photos_attach) AS s
WHERE subject_id IS NOT NULL
