-- uses: clean_stolen_vehicles
WITH split AS (
    SELECT *, string_split(regexp_extract(LOCATION, '\(([^(\x00-\x1f]*)\)$', 1), ',') AS numbers
    FROM clean_stolen_vehicles
), r AS (
    SELECT *, CASE WHEN len(numbers) = 2 AND decimal_of(numbers[1]) IS NOT NULL AND decimal_of(numbers[2]) IS NOT NULL
                   THEN [decimal_of(numbers[1]), decimal_of(numbers[2])] END AS point
    FROM split
)
SELECT
    "CASE" AS case_id,
    last_filled("OFFENSE CODE") AS offense_code,
    last_filled("OFFENSE DESCRIPTION") AS description,
    last_filled("REPORT DATE") AS report_date,
    last_filled("OCC DATE") AS occ_date,
    last_filled(LOCATION) AS address,
    last_filled(whole("DAY OF WEEK")) AS day_of_week,
    coalesce(last_filled(point[1]), 0) AS latitude,
    coalesce(last_filled(point[2]), 0) AS longitude,
    count(point) > 0 AS located
FROM r WHERE "CASE" IS NOT NULL GROUP BY 1
