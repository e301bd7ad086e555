WITH delivered AS (
    SELECT 'calls' AS set_name, dis_id AS source_id, upsize_ts, snapshot_at, dis_id, cfs_datetime AS received
    FROM dispatch_calls
    UNION SELECT 'units', dispatch_type_id, upsize_ts, snapshot_at, dis_id, timercvd FROM dispatch_units
    UNION SELECT 'persons', person_row_id, upsize_ts, snapshot_at, dis_id, NULL FROM dispatch_persons
), seen AS (
    FROM delivered
    JOIN (VALUES (DATE '2017-12-01'), (DATE '2018-01-01')) AS runs (run) ON timezone('UTC', snapshot_at) < run
    QUALIFY row_number() OVER (PARTITION BY run, set_name, source_id ORDER BY upsize_ts DESC) = 1
)
SELECT set_name, source_id, arg_max(upsize_ts, run) AS upsize_ts, min(run) AS first_run, max(run) AS last_run
FROM seen AS s
WHERE received >= run - 90
   OR set_name = 'persons' AND EXISTS (
        FROM seen AS c WHERE c.set_name = 'calls' AND c.run = s.run AND c.dis_id = s.dis_id AND c.received > c.run - 90
   )
GROUP BY ALL
