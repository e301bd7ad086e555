-- uses: clean_sheriff_arrests
WITH r AS (
    SELECT *, 'DCSO-' || nmmain AS subject_id, 'DCSO-' || arstnum AS arrest_id,
           leading_date(regexp_extract(birthd, '^.{19}\.\d{3}$')) AS born,
           leading_date(regexp_extract(bookdt, '^.{19}\.\d{3}$')) + try_cast(bookdt[12:] AS TIME) AS booked
    FROM clean_sheriff_arrests
), suspects AS (
    SELECT subject_id, last_filled("first") AS given, last_filled(middle) AS middle, last_filled("last") AS surname,
           last_filled(sex) AS sex, last_filled(race) AS race, last_filled(born) AS birth_date
    FROM r GROUP BY subject_id
), arrests AS (
    SELECT arrest_id, timezone('UTC', last_filled(booked) + INTERVAL 6 HOUR) AS arrested_at,
           last_filled(dispos) AS disposition, last_filled(classif) AS event_type, last_filled(judstat) AS statute,
           last_filled(arsttyp) AS category
    FROM r GROUP BY arrest_id
)
FROM (SELECT DISTINCT subject_id, arrest_id FROM r) JOIN suspects USING (subject_id) JOIN arrests USING (arrest_id)
