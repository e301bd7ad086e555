-- uses: data_rows
WITH records AS (
    SELECT 'dispatch_calls' AS source, * EXCLUDE (upsize_ts, snapshot_at, cfs_datetime, alertedtime, cfs_fire, cfs_ems)
    FROM dispatch_calls
    UNION ALL BY NAME
    SELECT 'dispatch_units' AS source,
           * EXCLUDE (upsize_ts, snapshot_at, tripnumber, timercvd, timedisp, timeenroute, timearr, timecomp)
    FROM dispatch_units
    UNION ALL BY NAME SELECT 'dispatch_persons' AS source, * EXCLUDE (upsize_ts, snapshot_at) FROM dispatch_persons
    UNION ALL BY NAME SELECT 'dispatch_staff' AS source, * FROM dispatch_staff
    UNION ALL BY NAME SELECT 'jail_bookings' AS source, * EXCLUDE (row_id) FROM jail_bookings
    UNION ALL BY NAME SELECT 'jail_charges' AS source, * EXCLUDE (row_id) FROM jail_charges
    UNION ALL BY NAME SELECT 'police_arrests' AS source, * EXCLUDE (row_id, export_date) FROM police_arrests
    UNION ALL BY NAME SELECT 'health_visits' AS source, * EXCLUDE (row_id) FROM health_visits
), cells AS (
    SELECT feed AS source, unnest(names) AS name, unnest(cells) AS text FROM data_rows
    UNION ALL
    FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM records) ON COLUMNS(* EXCLUDE (source)) INTO NAME name VALUE text)
), held AS (
    SELECT *, count(*) OVER own AS distinct_values, sum(uses) OVER own AS filled
    FROM (SELECT source, name, cleaned(text) AS held_value, count(*) AS uses FROM cells GROUP BY ALL)
    WHERE held_value IS NOT NULL
    WINDOW own AS (PARTITION BY source, name)
)
SELECT a.source, a.name AS "column", a.distinct_values AS "values", b.source AS target_source, b.name AS target_column,
       b.distinct_values AS target_values, a.distinct_values - count(*) AS dangling
FROM held AS a JOIN held AS b ON a.held_value = b.held_value AND (a.source != b.source OR a.name != b.name)
WHERE a.distinct_values >= 20 AND 4 * b.distinct_values >= 3 * b.filled
GROUP BY a.source, a.name, a.distinct_values, b.source, b.name, b.distinct_values
HAVING 2 * count(*) >= a.distinct_values AND count(*) >= 0.05::DOUBLE * b.distinct_values
