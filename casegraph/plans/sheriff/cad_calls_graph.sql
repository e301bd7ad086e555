-- uses: cad_export_clean, street_address_parts
-- then: member_facts
WITH r AS (
    SELECT * REPLACE (cleaned(xref) AS xref, cleaned(related_xref) AS related_xref,
        cleaned(event_number) AS event_number),
           nullif(concat(street_number, '|', street_name, '|', street_suffix, '|', apt), '|||') AS location_id
    FROM cad_export_clean LEFT JOIN street_address_parts USING (address)
)
SELECT 'people' AS set_name, [unnest([xref, related_xref])] AS ends FROM r
UNION ALL BY NAME
SELECT 'calls' AS set_name, [event_number] AS ends, call_type,
       CASE how_received WHEN '9' THEN 'E911 SYSTEM' WHEN 'A' THEN 'ALARM COMPANY' WHEN 'D' THEN 'OFFICER REQUEST'
            WHEN 'O' THEN 'OUTSIDE AGENCY' WHEN 'Q' THEN 'RECURRING CALL' WHEN 'S' THEN 'SERVICE CENTER / STATION HOUSE'
            WHEN 'T' THEN 'TELEPHONE' WHEN 'V' THEN 'VEHICLE' END AS how_received
FROM r
UNION ALL BY NAME
SELECT 'locations' AS set_name, [location_id] AS ends, street_number, street_name, street_suffix, apt, place_name FROM r
UNION ALL BY NAME SELECT 'subject_in' AS set_name, [xref, event_number] AS ends FROM r
UNION ALL BY NAME SELECT 'related_to' AS set_name, [related_xref, event_number] AS ends FROM r
UNION ALL BY NAME SELECT 'occurred_at' AS set_name, [event_number, location_id] AS ends FROM r
