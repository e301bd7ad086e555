-- uses: data_rows
WITH cells AS (
    SELECT feed, generate_subscripts(cells, 1)::INTEGER AS position, unnest(names) AS header, unnest(cells) AS written
    FROM data_rows
)
SELECT
    feed, position, header,
    feed || '.' || array_to_string(regexp_extract_all(header, '[A-Za-z0-9]'), '') AS fqn,
    count(*) AS records,
    count(*) - count(value) AS blanks,
    count(DISTINCT value) AS distinct_values,
    coalesce(max(length(value)), 0)::INTEGER AS max_length,
    CASE WHEN bool_and(regexp_full_match(value, '-?\d{1,18}')) THEN 'Int64'
         WHEN bool_and(regexp_full_match(value, '-?\d{1,18}(\.\d+)?')) THEN 'Double' ELSE 'String' END AS datatype
FROM (SELECT *, cleaned(written) AS value FROM cells)
GROUP BY feed, position, header
