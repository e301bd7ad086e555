WITH referred AS (
    SELECT 'unit_call' AS relation, dis_id::VARCHAR AS id, dispatch_type_id AS source_id FROM dispatch_units
    UNION SELECT 'person_call', dis_id::VARCHAR, person_row_id FROM dispatch_persons
    UNION SELECT 'unit_officer', upper(cleaned(officerid)), dispatch_type_id FROM dispatch_units
    UNION SELECT 'charge_booking', upper(cleaned(jail_id)), row_id FROM jail_charges
), present AS (
    SELECT unnest(['unit_call', 'person_call']) AS relation, dis_id::VARCHAR AS id FROM dispatch_calls
    UNION SELECT 'unit_officer', upper(cleaned(officerid)) FROM dispatch_staff
    UNION SELECT 'charge_booking', upper(cleaned(jail_id)) FROM jail_bookings
)
SELECT relation, id AS missing_id, count(*) AS edges, min(source_id) AS first_source
FROM referred ANTI JOIN present USING (relation, id)
WHERE id IS NOT NULL GROUP BY relation, id
