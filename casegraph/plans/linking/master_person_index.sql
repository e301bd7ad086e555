-- uses: person_rows, person_identity_clusters
WITH r AS (FROM person_rows JOIN person_identity_clusters ON identity = system || ':' || id),
best AS (
    SELECT person_id, given, surname, born FROM r WHERE signed GROUP BY person_id, given, surname, born
    QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY count(*) DESC, surname, given, born) = 1
)
SELECT
    person_id, best.given, best.surname, best.born AS birth_date, identities,
    count(DISTINCT system)::INTEGER AS systems,
    count(DISTINCT contact) FILTER (system = 'jail') AS bookings,
    count(DISTINCT contact) FILTER (system = 'health') AS visits,
    count(DISTINCT contact) FILTER (system = 'police') AS arrests
FROM r LEFT JOIN best USING (person_id) GROUP BY ALL
