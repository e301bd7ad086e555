-- uses: clean_arrest_log
WITH pieces AS (
    SELECT
        record_id,
        ['JR', 'JR.', 'SR', 'SR.', 'I', 'II', 'III', 'IV', 'V', 'VI'] AS known,
        words_of(regexp_extract(Name, '^([^,]*),', 1)) AS family,
        words_of(regexp_extract(Name, ',([^,]*)', 1)) AS personal,
        regexp_extract(sex_race, '(?s)^(.*) - (.*)$', ['sex', 'race']) AS described,
        regexp_extract("Height- Weight", '^(\d)''(\d{1,3})'''' - (\d{1,3}) LBS\.$',
            ['feet', 'inches', 'pounds']) AS build,
        regexp_extract(arrest_incident_addresses, '(?s)^(.+)\|(.+)$', ['arrest', 'incident']) AS places
    FROM clean_arrest_log
)
SELECT
    record_id,
    personal[1] AS given,
    nullif(array_to_string([w FOR w IN personal[2:] IF NOT list_contains(known, w)], ' '), '') AS middle,
    nullif(array_to_string(family[:1] || [w FOR w IN family[2:] IF NOT list_contains(known, w)], ' '), '') AS surname,
    coalesce(list_sort(list_intersect(family[2:] || personal[2:], known)), []) AS suffixes,
    CASE trimmed(described.sex) WHEN 'MALE' THEN 'M' WHEN 'FEMALE' THEN 'F' END AS sex,
    CASE WHEN trimmed(described.race) IN ('BLACK', 'WHITE', 'ASIAN') THEN lower(trimmed(described.race)) END AS race,
    CASE WHEN trimmed(described.race) = 'HISPANIC' THEN 'hispanic' END AS ethnicity,
    whole(build.feet) * 12 + whole(build.inches) AS height_in,
    whole(build.pounds) AS weight_lb,
    cleaned(places.arrest) AS arrest_address,
    cleaned(places.incident) AS incident_address
FROM pieces
