-- uses: mapped_visit_cells
WITH typed AS (
    SELECT *, CASE datatype
        WHEN 'int16' THEN try_cast(integer_text(written) AS SMALLINT)::VARCHAR
        WHEN 'int32' THEN try_cast(integer_text(written) AS INTEGER)::VARCHAR
        WHEN 'int64' THEN try_cast(integer_text(written) AS BIGINT)::VARCHAR
        WHEN 'double' THEN (decimal_of(written) + 0.0)::VARCHAR
        WHEN 'boolean' THEN flag_of(written)::VARCHAR
        WHEN 'date' THEN iso_date(written)::VARCHAR
        WHEN 'guid' THEN guid_of(written)
        ELSE nullif(written, '') END AS value
    FROM mapped_visit_cells WHERE pii IS NOT NULL
)
SELECT
    source_column, fqn, datatype,
    count(*) FILTER (written = '') AS blank,
    count(value) AS valid,
    count(*) FILTER (written <> '' AND value IS NULL) AS rejected,
    count(DISTINCT value) AS distinct_values,
    min(row_id) FILTER (written <> '' AND value IS NULL) AS first_rejected
FROM typed GROUP BY 1, 2, 3
