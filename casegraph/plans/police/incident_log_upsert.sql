-- uses: clean_arrest_log, clean_incident_log
WITH r AS (
    SELECT *, 'LPD-' || "Case # Off. Seq." AS incident_id,
           year_first_date("Rpt. Date Rpt. Time Rpt. Day") + clock_time(coalesce("OLrep-time", '12:00')) AS reported,
           year_first_date("From Date From Time From Day") + clock_time(coalesce("OLstart-time", '12:00')) AS started,
           year_first_date("To Date To Time To Day") + clock_time(coalesce("OLend-time", '12:00')) AS ended
    FROM clean_incident_log
    UNION ALL BY NAME SELECT 'LPD-' || "Case Number" AS incident_id, true AS was_stored FROM clean_arrest_log
)
SELECT
    incident_id,
    CASE WHEN count(was_stored) = 0 THEN 'inserted' WHEN count(record_id) = 0
        THEN 'untouched' ELSE 'updated' END AS outcome,
    timezone('UTC', from_new_york(last_filled(reported))) AS reported_at,
    timezone('UTC', from_new_york(last_filled(started))) AS started_at,
    timezone('UTC', from_new_york(last_filled(ended))) AS ended_at,
    last_filled("Case Status") AS status,
    last_filled(Location) AS location,
    last_filled(comments) AS narrative,
    all_values(Class) AS classes
FROM r WHERE incident_id IS NOT NULL GROUP BY incident_id
