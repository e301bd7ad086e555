-- uses: arrest_log_graph, incident_log_upsert, clean_incident_log
WITH occurred AS (
    SELECT target AS address, incident_log_upsert.*
    FROM arrest_log_graph JOIN incident_log_upsert ON incident_id = id WHERE set_name = 'occurred_at'
), beats AS (
    SELECT id AS address, NULL AS beat FROM arrest_log_graph WHERE set_name = 'addresses'
    UNION SELECT Location, "Beat Sector Neighborhood" FROM clean_incident_log WHERE Location IS NOT NULL
), addresses AS (
    SELECT address, all_values(beat) AS beats FROM beats GROUP BY address
)
SELECT
    address,
    beats,
    (SELECT count(*) FROM occurred AS o WHERE o.address = a.address) AS incidents,
    (SELECT count(*) FROM occurred AS o WHERE o.address = a.address AND outcome = 'untouched') AS stubs,
    (SELECT count(DISTINCT id) FROM occurred AS o JOIN arrest_log_graph ON target = incident_id
     WHERE o.address = a.address AND set_name = 'arrested_in') AS suspects,
    (SELECT all_values(class) FROM (SELECT unnest(classes) AS class FROM occurred AS o WHERE o.address = a.address))
        AS classes,
    (SELECT max(reported_at) FROM occurred AS o WHERE o.address = a.address) AS last_reported_at
FROM addresses AS a
