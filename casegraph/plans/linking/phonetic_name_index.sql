WITH written AS (
    SELECT 'health' AS source, subject_id AS id, lastname AS surname FROM health_visits
    UNION SELECT 'jail', mni_no, string_split(jname, ',')[1] FROM jail_bookings
), spelled AS (
    SELECT source, cleaned(id) AS source_id, regexp_replace(upper(surname), '[^A-Z]', '', 'g') AS spelling,
           translate(spelling[1] || translate(spelling[2:], 'HW', ''),
                     'BFPVCGJKQSXZDTLMNRAEIOUYHW', '11112222222233455600000000') AS digits
    FROM written
), coded AS (
    SELECT *, rpad(spelling[1] || coalesce(array_to_string(
        [digits[i] FOR i IN range(2, length(digits) + 1) IF digits[i] NOT IN ('0', digits[i - 1])], ''
    ), ''), 4, '0') AS code
    FROM spelled WHERE source_id IS NOT NULL AND spelling <> ''
)
SELECT source, source_id, code, all_values(spelling) AS spellings, count(*) OVER (PARTITION BY code) AS block_size
FROM coded GROUP BY source, source_id, code
