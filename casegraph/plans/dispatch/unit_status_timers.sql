WITH reports AS (
    SELECT dispatch_type_id, dis_id, snapshot_at, upsize_ts,
           CASE WHEN timecomp IS NOT NULL THEN 'cleared' WHEN timearr IS NOT NULL THEN 'on_scene'
                WHEN timeenroute IS NOT NULL THEN 'en_route' WHEN timedisp IS NOT NULL THEN 'dispatched'
                ELSE 'waiting' END AS status
    FROM dispatch_units
    QUALIFY row_number() OVER (PARTITION BY dispatch_type_id, snapshot_at ORDER BY upsize_ts DESC) = 1
), last_heard AS (
    SELECT dispatch_type_id, snapshot_at AS heard FROM reports
    QUALIFY coalesce(
        lead(snapshot_at) OVER (PARTITION BY dispatch_type_id ORDER BY snapshot_at) > snapshot_at + to_hours(24), true
    )
), news AS (
    SELECT r.*, heard
    FROM reports AS r ASOF JOIN last_heard AS l ON r.dispatch_type_id = l.dispatch_type_id AND snapshot_at <= heard
    QUALIFY upsize_ts = max(upsize_ts) OVER (PARTITION BY r.dispatch_type_id, heard ORDER BY snapshot_at)
), stints AS (
    SELECT *, lead(snapshot_at) OVER (PARTITION BY dispatch_type_id, heard ORDER BY snapshot_at) AS changed
    FROM (
        FROM news
        QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY dispatch_type_id, heard ORDER BY snapshot_at)
    )
), overdue AS (
    SELECT *, snapshot_at AS since, snapshot_at + to_minutes(allowed) AS due
    FROM stints
    JOIN (VALUES ('waiting', 15), ('dispatched', 30), ('en_route', 45), ('on_scene', 120)) AS limits (status, allowed)
        USING (status)
    WHERE changed IS NULL OR changed > due
)
SELECT dispatch_type_id, dis_id, status, since, 'overdue' AS event, due AS event_at FROM overdue
UNION ALL
SELECT dispatch_type_id, dis_id, status, since, 'moved_on', changed FROM overdue WHERE changed IS NOT NULL
UNION ALL
SELECT dispatch_type_id, dis_id, status, since, 'lost', heard + to_hours(24) FROM overdue WHERE changed IS NULL
