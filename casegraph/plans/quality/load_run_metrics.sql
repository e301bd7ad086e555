-- uses: raw_city_police, clean_jail_bookings, clean_jail_charges
WITH suspects AS (
    SELECT cleaned("Jacket #") AS suspect, cleaned("Arrest #") AS arrest FROM raw_city_police
    WHERE "Subject Type" = 'Suspect'
), officers AS (
    SELECT mni_no, unnest([arrest_officer_id, search_officer_id, release_officer_id, transport_officer_id]) AS officer
    FROM clean_jail_bookings
), loads AS (
    SELECT 1 AS step, 'city_suspects_graph' AS load_name, ['suspects', 'arrests', 'arrested_in'] AS filled,
           (SELECT count(*) FROM export_records WHERE feed = 'city_police' AND line_no > 1) AS rows_read,
           count(*) AS rows_mapped
    FROM suspects
    UNION ALL
    SELECT 2, 'jail_bookings_graph',
           ['subjects', 'bookings', 'records', 'officers', 'interacted_with', 'booked_in', 'details_of'],
           count(*), count(*)
    FROM jail_bookings
    UNION ALL
    SELECT 3, 'jail_charges_graph',
           ['bookings', 'charges', 'offenses', 'sentences', 'appears_in', 'results_in', 'leads_to'], count(*), count(*)
    FROM jail_charges
), offers AS (
    SELECT 1 AS offered_in, 'suspects' AS set_name, [suspect] AS ends FROM suspects
    UNION ALL SELECT 1, 'arrests', [arrest] FROM suspects
    UNION ALL SELECT 1, 'arrested_in', [suspect, arrest] FROM suspects
    UNION ALL SELECT 2, 'subjects', [mni_no] FROM clean_jail_bookings
    UNION ALL SELECT 2, 'bookings', [jail_id] FROM clean_jail_bookings
    UNION ALL SELECT 2, 'records', [jailrecordid] FROM clean_jail_bookings
    UNION ALL SELECT 2, 'officers', [officer] FROM officers
    UNION ALL SELECT 2, 'interacted_with', [mni_no, officer] FROM officers
    UNION ALL SELECT 2, 'booked_in', [mni_no, jail_id] FROM clean_jail_bookings
    UNION ALL SELECT 2, 'details_of', [jailrecordid, jail_id] FROM clean_jail_bookings
    UNION ALL SELECT 3, 'bookings', [jail_id] FROM clean_jail_charges
    UNION ALL SELECT 3, unnest(['charges', 'offenses', 'sentences']), [charge_id] FROM clean_jail_charges
    UNION ALL SELECT 3, 'appears_in', [charge_id, jail_id] FROM clean_jail_charges
    UNION ALL SELECT 3, unnest(['results_in', 'leads_to']), [charge_id, charge_id] FROM clean_jail_charges
)
SELECT
    load_name, set_name, rows_read, rows_mapped,
    count(*) FILTER (offered_in = step AND complete) AS emitted,
    count(*) FILTER (offered_in = step AND NOT complete) AS dropped,
    count(DISTINCT ends) FILTER (offered_in <= step AND complete) AS "stored"
FROM (SELECT *, unnest(filled) AS set_name FROM loads)
LEFT JOIN (SELECT *, list_count(ends) = len(ends) AS complete FROM offers) USING (set_name)
GROUP BY ALL
