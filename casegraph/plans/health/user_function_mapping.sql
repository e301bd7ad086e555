-- uses: clean_health_visits
SELECT
    row_id,
    'ASSESSMENT-' || visit_id AS entity_id,
    whole(regexp_extract(bloodpressure, '^(\d{1,3})/\d{1,3}$', 1)) AS systolic,
    bloodpressure IS NOT NULL AND systolic IS NULL AS failed,
    list_sort(list_distinct([lower(w) FOR w IN regexp_extract_all(coalesce(symptoms, ''), '[A-Za-z]+')])) AS terms
FROM clean_health_visits WHERE visit_id IS NOT NULL
