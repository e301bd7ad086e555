-- uses: named_entries
-- Every text cell of a visit ('' if blank), once for each property that the catalogue maps it to.
WITH cells AS (
    UNPIVOT (SELECT row_id, coalesce(COLUMNS(* EXCLUDE (row_id)), '') FROM health_visits)
    ON COLUMNS(* EXCLUDE (row_id)) INTO NAME source_column VALUE written
), own AS (FROM named_entries WHERE module_name = 'health_visits'),
mapped AS (SELECT DISTINCT unnest(columns_read) AS source_column, unnest(fqns) AS fqn
    FROM own WHERE entry_kind = 'mapping'),
declared AS (
    SELECT fqn, first(datatype ORDER BY entry_id) AS datatype, bool_or(coalesce(pii, false)) AS pii
    FROM (SELECT *, unnest(fqns) AS fqn FROM own WHERE entry_kind = 'properties') WHERE fqn <> '' GROUP BY fqn
)
SELECT row_id, source_column, trimmed(written) AS written, fqn, datatype, pii
FROM cells JOIN mapped USING (source_column) LEFT JOIN declared USING (fqn)
