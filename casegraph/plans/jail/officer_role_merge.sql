-- uses: booking_officers
WITH officers AS (
    SELECT upper(id) AS officer_id, all_values(lower(role)) AS roles, all_values(badge) AS badges,
           count(DISTINCT jail_id) AS bookings, count(DISTINCT mni_no) AS subjects
    FROM booking_officers WHERE id IS NOT NULL GROUP BY 1
), staff AS (
    SELECT upper(cleaned(officerid)) AS officer_id, first(trimmed(title) ORDER BY trimmed(systemuserid)) AS title
    FROM dispatch_staff GROUP BY 1
)
SELECT officers.*, coalesce(title, '') AS title, staff.officer_id IS NOT NULL AS on_staff
FROM officers LEFT JOIN staff ON staff.officer_id = officers.officer_id
