WITH versions AS (
    SELECT DISTINCT dis_id, upsize_ts AS call_version, snapshot_at AS valid_from, type_id, priority, clearedby,
        (SELECT min(snapshot_at) FROM dispatch_calls WHERE dis_id = c.dis_id AND upsize_ts > c.upsize_ts) AS valid_to
    FROM dispatch_calls AS c
)
SELECT DISTINCT
    dispatch_type_id, upsize_ts, u.dis_id, snapshot_at,
    CASE WHEN call_version IS NOT NULL THEN 'matched'
         WHEN u.dis_id IN (SELECT dis_id FROM dispatch_calls) THEN 'not_yet' ELSE 'no_call' END AS status,
    call_version, valid_from, valid_to, v.type_id, priority, clearedby
FROM dispatch_units AS u
LEFT JOIN versions AS v
    ON v.dis_id = u.dis_id AND valid_from <= snapshot_at AND snapshot_at < coalesce(valid_to, 'infinity')
