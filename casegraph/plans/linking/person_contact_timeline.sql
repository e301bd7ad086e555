-- uses: person_identity_clusters
WITH mentions AS (
    SELECT 'jail:' || mni_no AS identity, 'booking' AS kind, jail_id AS contact_id, us_date(date_in) AS dated
    FROM clean_jail_bookings
    UNION ALL SELECT 'health:' || subject_id, 'visit', visit_id, iso_date(visitdate) FROM clean_health_visits
    UNION ALL
    SELECT 'police:' || agency || '-' || suspect_id, 'arrest', agency || '-' || arrest_number,
           short_us_moment(arrestdate)::DATE
    FROM clean_police_arrests
), contacts AS (
    SELECT person_id, kind, contact_id, min(dated) AS contact_date
    FROM mentions JOIN person_identity_clusters USING (identity) WHERE contact_id IS NOT NULL GROUP BY ALL
)
SELECT
    *,
    (row_number() OVER in_order)::INTEGER AS position,
    (contact_date - lag(contact_date) OVER in_order)::INTEGER AS days_since,
    count(*) OVER past_year AS contacts_year,
    (count(DISTINCT kind) OVER past_year)::INTEGER AS kinds_year
FROM contacts WHERE contact_date IS NOT NULL
WINDOW in_order AS (PARTITION BY person_id ORDER BY contact_date, kind, contact_id),
       past_year AS (PARTITION BY person_id ORDER BY contact_date RANGE INTERVAL 364 DAY PRECEDING)
UNION ALL BY NAME FROM contacts WHERE contact_date IS NULL
