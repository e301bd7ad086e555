-- uses: clean_dispatch_units, clean_dispatch_persons
WITH parties AS (
    SELECT *, coalesce(NOT names_organisation(oname), false) AS person, concat(make, model, lic, lis) <> '' AS vehicle
    FROM clean_dispatch_persons
), routed AS (
    SELECT 'dispatch_units' AS source, dispatch_type_id AS source_id, upsize_ts,
           CASE WHEN names_organisation(unit_name) THEN 'unit' ELSE 'officer' END AS route
    FROM clean_dispatch_units
    UNION ALL
    SELECT 'dispatch_persons', person_row_id, upsize_ts,
           ['neither', 'person', 'vehicle', 'person_vehicle'][1 + person::INTEGER + 2 * vehicle::INTEGER]
    FROM parties
)
SELECT *, count(*) AS copies FROM routed GROUP BY ALL
