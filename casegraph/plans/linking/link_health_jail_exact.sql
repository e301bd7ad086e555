-- uses: person_rows
WITH signed_ids AS (SELECT DISTINCT system, id, given, surname, born FROM person_rows WHERE signed)
SELECT
    h.id AS subject_id,
    j.id AS mni_no,
    count(*) AS signatures,
    (SELECT count(DISTINCT contact) FROM person_rows WHERE system = 'health' AND id = h.id) AS visits,
    (SELECT count(DISTINCT contact) FROM person_rows WHERE system = 'jail' AND id = j.id) AS bookings
FROM signed_ids AS h JOIN signed_ids AS j USING (given, surname, born)
WHERE h.system = 'health' AND j.system = 'jail'
GROUP BY h.id, j.id
