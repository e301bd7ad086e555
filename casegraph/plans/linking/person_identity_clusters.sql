-- uses: person_rows
WITH RECURSIVE named AS (SELECT DISTINCT system || ':' || id AS identity, given, surname, born, signed
    FROM person_rows),
links AS (
    SELECT DISTINCT a.identity AS near, b.identity AS far FROM named AS a JOIN named AS b USING (given, surname, born)
    WHERE a.signed
), reached AS (
    SELECT identity, identity AS other FROM named
    UNION SELECT identity, far FROM reached JOIN links ON near = other
)
SELECT identity, min(other) AS person_id, count(*) AS identities FROM reached GROUP BY identity
