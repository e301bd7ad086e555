-- uses: clean_police_arrests
WITH exported AS (
    SELECT agency, arrest_number, all_values(offense) AS offenses,
           dense_rank() OVER (PARTITION BY agency ORDER BY export_date) AS version
    FROM clean_police_arrests WHERE agency IS NOT NULL AND arrest_number IS NOT NULL
    GROUP BY agency, arrest_number, export_date
),
newest AS (FROM exported QUALIFY version = max(version) OVER (PARTITION BY agency)),
earlier AS (FROM exported QUALIFY version = max(version) OVER (PARTITION BY agency) - 1)
SELECT
    agency,
    arrest_number,
    coalesce(n.version, e.version + 1)::INTEGER AS version,
    CASE WHEN e.version IS NULL THEN 'added' WHEN n.version IS NULL THEN 'removed'
         WHEN n.offenses <> e.offenses THEN 'changed' ELSE 'same' END AS change,
    n.offenses
FROM newest AS n FULL JOIN earlier AS e USING (agency, arrest_number)
