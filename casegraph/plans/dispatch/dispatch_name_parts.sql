-- uses: clean_dispatch_calls, clean_dispatch_units, clean_dispatch_persons, clean_dispatch_staff
WITH written AS (
    SELECT oname AS name, true AS in_calls FROM clean_dispatch_persons
    UNION SELECT unit_name, true FROM clean_dispatch_units
    UNION SELECT unnest([operator_name, assigned_officer]), true FROM clean_dispatch_calls
    UNION SELECT unnest([firstname, lastname]), false FROM clean_dispatch_staff
), split AS (
    SELECT
        name,
        bool_or(in_calls) AS in_calls,
        translate(name, '0123456789', '') AS bare,
        CASE WHEN names_organisation(bare) THEN '' ELSE bare END AS person,
        contains(person, ',') AS inverted,
        words_of(CASE WHEN inverted THEN split_part(person, ',', 2) ELSE person END) AS parts
    FROM written WHERE name IS NOT NULL GROUP BY name
)
SELECT
    name,
    names_organisation(name) AS is_organisation,
    CASE WHEN name[1] BETWEEN '0' AND '9' THEN split_part(name, ' ', 1) END AS badge,
    coalesce(parts[1], '') AS given,
    CASE WHEN inverted THEN parts[2:] ELSE parts[2:len(parts) - 1] END AS middle,
    CASE WHEN inverted THEN trimmed(split_part(person, ',', 1)) ELSE coalesce(parts[-1], '') END AS surname,
    in_calls
FROM split
