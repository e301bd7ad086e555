-- uses: clean_police_arrests, clean_incident_log, newest_calls, image_folder_to_csv
WITH points AS (
    SELECT dis_id, decimal_of(trimmed(latitude)) AS north, decimal_of(trimmed(longitude)) AS east,
           CASE WHEN concat(trimmed(latitude), trimmed(longitude)) <> ''
                THEN concat(trimmed(latitude), ',', trimmed(longitude)) END AS text
    FROM newest_calls
), typed AS (
    SELECT 'DateTimeOffset' AS datatype, row_id::VARCHAR AS id, arrestdate AS text,
           timezone('UTC', short_us_moment(arrestdate) + INTERVAL 6 HOUR) AS instant
    FROM clean_police_arrests
    UNION ALL BY NAME
    SELECT 'TimeOfDay' AS datatype, record_id::VARCHAR AS id, "OLrep-time" AS text,
           strftime(DATE '2000-01-01' + clock_time("OLrep-time"), '%H:%M:%S') AS time_of_day
    FROM clean_incident_log
    UNION ALL BY NAME
    SELECT 'GeographyPoint' AS datatype, dis_id::VARCHAR AS id, text, abs(north) <= 90 AND abs(east) <= 180 AS on_earth,
           if(on_earth, north, NULL) AS latitude, if(on_earth, east, NULL) AS longitude
    FROM points
    UNION ALL BY NAME
    SELECT 'Binary' AS datatype, file_path AS id, nullif(mugshot, '') AS text, from_base64(text) AS content
    FROM image_folder_to_csv
)
SELECT datatype, id,
       CASE WHEN text IS NULL THEN 'blank'
            WHEN instant IS NULL AND time_of_day IS NULL AND latitude IS NULL AND content IS NULL THEN 'rejected'
            ELSE 'valid' END AS status,
       instant, time_of_day, latitude, longitude, content, if(status = 'rejected', text, NULL) AS rejected_text
FROM typed
