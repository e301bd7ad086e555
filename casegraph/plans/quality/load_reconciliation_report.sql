-- uses: clean_jail_bookings, clean_police_arrests, clean_health_visits, split_records
WITH offered AS (
    SELECT 'jail_bookings' AS source, [jail_id] AS id, NULL AS refusal FROM clean_jail_bookings
    UNION ALL SELECT 'police_arrests', [agency, arrest_number], NULL FROM clean_police_arrests
    UNION ALL SELECT 'health_visits', [visit_id], NULL FROM clean_health_visits
    UNION ALL
    SELECT feed, [cleaned(cells[list_position(names, 'Arrest #')])],
           CASE WHEN len(cells) IS DISTINCT FROM len(names) THEN 'malformed' WHEN cells[1] <> 'Suspect'
               THEN 'filtered' END
    FROM split_records WHERE feed = 'city_police' AND line_no > 1
), classified AS (SELECT *, coalesce(refusal, if(list_count(id) < len(id), 'no_id', 'loaded')) AS fate FROM offered)
SELECT
    source,
    count(fate) AS rows_in,
    count(*) FILTER (fate = 'malformed') AS malformed,
    count(*) FILTER (fate = 'filtered') AS filtered,
    count(*) FILTER (fate = 'no_id') AS no_id,
    count(*) FILTER (fate = 'loaded') AS loaded,
    count(DISTINCT id) FILTER (fate = 'loaded') AS entities,
    loaded / nullif(rows_in, 0) AS loaded_ratio
FROM (SELECT unnest(['jail_bookings', 'police_arrests', 'health_visits', 'city_police']) AS source)
LEFT JOIN classified USING (source)
GROUP BY source
