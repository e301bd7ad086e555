-- uses: clean_jail_charges, clean_jail_bookings
SELECT 'appears_in' AS set_name, 'dst' AS side, jail_id AS id, count(DISTINCT charge_id) AS edges
FROM clean_jail_charges ANTI JOIN clean_jail_bookings USING (jail_id)
WHERE jail_id IS NOT NULL AND charge_id IS NOT NULL
GROUP BY jail_id
