-- uses: raw_addresses
SELECT
    record_id,
    a.NUMBER || ' ' || a.STREET || ' ' || a.UNIT || ', ' || a.CITY || ' ' || a.POSTCODE AS query,
    point_id, formatted_address, latitude, longitude
FROM raw_addresses AS a
LEFT JOIN (FROM address_points WHERE latitude IS NOT NULL AND longitude IS NOT NULL) AS p
    ON upper(squeezed(p.house_number)) = upper(squeezed(cleaned(a.NUMBER)))
    AND upper(squeezed(p.street)) = upper(squeezed(cleaned(a.STREET)))
    AND upper(squeezed(p.city)) = upper(squeezed(cleaned(a.CITY)))
    AND (cleaned(a.POSTCODE) IS NULL OR upper(squeezed(p.postcode)) = upper(squeezed(a.POSTCODE)))
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY point_id) = 1
