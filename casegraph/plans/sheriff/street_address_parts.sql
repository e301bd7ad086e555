-- uses: raw_cad
WITH counted AS (
    SELECT cleaned(split_part(LocationAddress, '[', 1)) AS address, count(*) AS mentions FROM raw_cad GROUP BY 1
), classified AS (
    SELECT *, regexp_matches(address, '/|VARIOUS|HOMELESS|LAT:|TRANSIENTS') AS special,
           address[1] BETWEEN '0' AND '9' AS numbered, string_split(address, ' ') AS parts
    FROM counted WHERE address IS NOT NULL
)
SELECT
    address,
    CASE WHEN numbered AND NOT contains(address, '/') THEN parts[1] END AS street_number,
    CASE WHEN numbered AND len(parts) > 1 AND NOT special THEN trimmed(array_to_string(parts[2:], ' '))
         ELSE address END AS street_name,
    CASE WHEN NOT special THEN parts[-1] END AS street_suffix,
    mentions
FROM classified
