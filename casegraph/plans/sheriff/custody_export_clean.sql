-- uses: data_rows
SELECT record_id, c[1] AS xref, c[2] AS custody_id, c[3] AS event_number, c[4] AS booking_code, c[5] AS booked,
       c[6] AS charge_sequence, c[7] AS arrest_charge, c[8] AS description, c[9] AS release_code, c[10] AS docket,
       c[11] AS violation_count, c[12] AS released
FROM (SELECT *, list_transform(cells, lambda written: squeezed(written)) AS c FROM data_rows WHERE feed = 'custody')
WHERE NOT contains(record_text, 'CustodyID')
