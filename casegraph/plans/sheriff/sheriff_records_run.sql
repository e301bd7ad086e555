-- uses: gang_members_graph, cad_calls_graph, custody_graph, mugshots_upsert
WITH facts AS (FROM gang_members_graph UNION FROM cad_calls_graph UNION FROM custody_graph),
people AS (SELECT id AS xref FROM facts WHERE set_name = 'people' UNION SELECT xref FROM mugshots_upsert)
SELECT
    xref,
    count(*) FILTER (set_name = 'member_of') AS gangs,
    count(*) FILTER (set_name = 'subject_in') AS subject_calls,
    count(*) FILTER (set_name = 'related_to') AS related_calls,
    count(*) FILTER (set_name = 'was_booked') AS bookings,
    coalesce(max(len(m.mugshots)), 0) AS mugshots,
    coalesce(max(outcome), 'inserted') = 'inserted' AS is_stub
FROM people LEFT JOIN mugshots_upsert AS m USING (xref) LEFT JOIN facts ON id = xref
GROUP BY xref
