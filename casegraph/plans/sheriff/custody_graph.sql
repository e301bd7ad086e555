-- uses: custody_export_clean
-- then: member_facts
WITH r AS (
    SELECT * REPLACE (
        cleaned(xref) AS xref, cleaned(custody_id) AS custody_id, cleaned(arrest_charge) AS arrest_charge,
        strftime(short_us_moment(booked), '%Y-%m-%dT%H:%M:00.000') AS booked,
        strftime(short_us_moment(released), '%Y-%m-%dT%H:%M:00.000') AS released
    )
    FROM custody_export_clean
)
SELECT 'people' AS set_name, [xref] AS ends FROM r
UNION ALL BY NAME SELECT 'bookings' AS set_name, [custody_id] AS ends, event_number, booking_code, booked FROM r
UNION ALL BY NAME
SELECT 'charges' AS set_name, [arrest_charge || '|' || released] AS ends, charge_sequence, arrest_charge, description,
       release_code, docket, violation_count, released
FROM r
UNION ALL BY NAME SELECT 'was_booked' AS set_name, [xref, custody_id] AS ends FROM r
UNION ALL BY NAME SELECT 'charge_in' AS set_name, [arrest_charge || '|' || released, custody_id] AS ends FROM r
