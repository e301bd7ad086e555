-- uses: clean_shelter_arrests
WITH parsed AS (
    SELECT *, us_date("occ year")::VARCHAR AS occurred, whole(regexp_extract("time occ", '^\d{1,4}$')) AS digits
    FROM clean_shelter_arrests
), r AS (
    SELECT *, CASE WHEN digits < 2400 AND digits % 100 < 60 THEN printf('%02d:%02d:00.000', digits // 100, digits % 100)
              END AS clock
    FROM parsed
)
SELECT
    "person id no" AS person_id,
    last_filled("last name") AS last_name,
    last_filled("first name") AS first_name,
    last_filled(us_date(dob)) AS birth_date,
    all_values("case") AS cases,
    all_values(coalesce(occurred || 'T' || clock, occurred, clock)) AS moments,
    all_values("3-adult,103-juv") AS age_codes,
    all_values(location) AS locations,
    all_values("ncic des") AS offenses
FROM r WHERE "person id no" IS NOT NULL GROUP BY 1
