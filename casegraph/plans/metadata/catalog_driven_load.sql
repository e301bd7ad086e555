-- uses: resolved_mappings
WITH source_rows AS (
    SELECT 'jail_bookings' AS module_name, row_id, to_json(t)::MAP(VARCHAR, VARCHAR) AS cells FROM jail_bookings AS t
    UNION ALL SELECT 'jail_charges', row_id, to_json(t)::MAP(VARCHAR, VARCHAR) FROM jail_charges AS t
    UNION ALL SELECT 'police_arrests', row_id, to_json(t)::MAP(VARCHAR, VARCHAR) FROM police_arrests AS t
    UNION ALL SELECT 'health_visits', row_id, to_json(t)::MAP(VARCHAR, VARCHAR) FROM health_visits AS t
), applied AS (
    SELECT m.*, row_id, [cleaned(cells[c]) FOR c IN columns_read] AS held
    FROM resolved_mappings AS m JOIN source_rows USING (module_name)
    WHERE refers_to <> '' AND type_name <> '' AND type_fqns IS NOT NULL AND list_has_all(map_keys(cells), columns_read)
), entities AS (
    SELECT *, array_to_string(parts, '|') AS id
    FROM (SELECT *, [held[list_position(fqns, nullif(k, ''))] FOR k IN type_key] AS parts
        FROM applied WHERE len(src) = 0)
    WHERE len(parts) > 0 AND list_count(parts) = len(parts)
), present AS (
    SELECT refers_to AS set_name, id, NULL AS target, fqns, held FROM entities
    UNION ALL
    SELECT e.refers_to, s.id, t.id, e.fqns, e.held
    FROM applied AS e
    JOIN entities AS s ON (s.module_name, s.row_id) = (e.module_name, e.row_id) AND s.name = nullif(e.src[1], '')
    JOIN entities AS t ON (t.module_name, t.row_id) = (e.module_name, e.row_id) AND t.name = nullif(e.dst[1], '')
    WHERE s.owns_alias AND t.owns_alias
)
FROM (SELECT set_name, id, target, unnest(fqns) AS property, unnest(held) AS value FROM present)
WHERE property <> '' AND value IS NOT NULL
UNION SELECT set_name, id, target, NULL, NULL FROM present
