-- uses: person_rows
-- DuckDB counts edits in bytes, so the letters of each pair are first mapped to one-byte stand-ins.
WITH patients AS (SELECT DISTINCT id, given, surname, born FROM person_rows WHERE signed AND system = 'health'),
subjects AS (SELECT DISTINCT id, given, surname, born FROM person_rows WHERE signed AND system = 'jail'),
pairs AS (
    SELECT h, j FROM patients AS h JOIN subjects AS j ON h.born = j.born
    UNION SELECT h, j FROM patients AS h JOIN subjects AS j ON h.given = j.given AND h.surname = j.surname
), lettered AS (
    SELECT *, array_to_string(list_distinct(string_split(h.given || h.surname || j.given || j.surname, '')),
        '') AS letters,
           array_to_string([chr(code::INTEGER) FOR code IN range(1, 128)], '') AS bytes
    FROM pairs
), scored AS (
    SELECT h.id AS subject_id, j.id AS mni_no,
           (levenshtein(translate(h.given, letters, bytes), translate(j.given, letters, bytes))
            + levenshtein(translate(h.surname, letters, bytes), translate(j.surname, letters, bytes)))::INTEGER
                AS edits,
           abs(h.born - j.born)::INTEGER AS day_gap
    FROM lettered
)
FROM scored
WHERE day_gap = 0 AND edits <= 2 OR edits = 0 AND day_gap <= 31
QUALIFY row_number() OVER (PARTITION BY subject_id, mni_no ORDER BY day_gap, edits) = 1
